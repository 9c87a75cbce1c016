SELECT p.id, p.user_id, p.match_id,
       CASE WHEN a.id IS NULL AND f.id IS NULL THEN 'both' WHEN a.id IS NULL THEN 'user' ELSE 'match' END AS missing
FROM predictions p
LEFT JOIN accounts a ON a.id = p.user_id
LEFT JOIN fixtures f ON f.id = p.match_id
WHERE a.id IS NULL OR f.id IS NULL
