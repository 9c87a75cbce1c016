SELECT username, COUNT(*) AS n, list(id ORDER BY id) AS ids
FROM accounts WHERE username IS NOT NULL AND username <> ''
GROUP BY username HAVING COUNT(*) > 1
