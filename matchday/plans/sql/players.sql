SELECT id, username FROM accounts WHERE is_admin IS DISTINCT FROM 'True'
