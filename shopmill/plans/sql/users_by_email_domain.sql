SELECT user_id, name, email
FROM users
WHERE lower(regexp_extract(email, '@([A-Za-z.]+)\z', 1))
      IN ('gmail.com', 'hotmail.com', 'lunamail.example', 'solpost.example')
