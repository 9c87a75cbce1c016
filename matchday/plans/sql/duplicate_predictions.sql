SELECT user_id, match_id, COUNT(*) AS n, list(id ORDER BY id) AS ids
FROM predictions GROUP BY user_id, match_id HAVING COUNT(*) > 1
