SELECT id, NULLIF(username, '') AS username, NULLIF(password_hash, '') AS password_hash,
       is_admin IS NOT DISTINCT FROM 'True' AS is_admin, imported_points,
       CASE
           WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
               THEN timezone('UTC', try_cast(created_at AS TIMESTAMPTZ))
           WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
               THEN try_cast(created_at AS TIMESTAMP)
       END AS created_at
FROM accounts
