SELECT id, username,
       CASE WHEN is_admin IS NOT DISTINCT FROM 'True' THEN 'Admin' ELSE 'User' END AS role,
       username IS DISTINCT FROM 'admin' AS deletable
FROM accounts
