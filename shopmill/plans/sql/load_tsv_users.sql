SELECT line_id, row_no AS user_id, parsed,
       if(parsed, given['name'], NULL) AS name,
       if(parsed, given['email'], NULL) AS email,
       if(parsed, given['password_hash'], NULL) AS password_hash,
       if(parsed, fitted['registered_at'], NULL)::TIMESTAMP AS registered_at,
       if(parsed, fitted['is_active'], NULL)::BOOLEAN AS is_active,
       if(parsed, given['country'], NULL) AS country
FROM (${load_rows})
WHERE table_name = 'users'
