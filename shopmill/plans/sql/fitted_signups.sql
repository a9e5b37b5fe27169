-- Signups with their text cut to size, and whether they keep the row rules of users.
SELECT signup_id, batch_id, s.name[:100] AS name, s.email[:100] AS email, s.country[:50] AS country,
       coalesce(
           length(rtrim(s.name, ' ')) <= 100
           AND length(rtrim(s.email, ' ')) <= 100 AND regexp_full_match(s.email[:100], ${email_pattern})
           AND length(rtrim(s.password_hash, ' ')) <= 255
           AND (s.country IS NULL OR length(rtrim(s.country, ' ')) <= 50),
           false) AS sound
FROM signups s
