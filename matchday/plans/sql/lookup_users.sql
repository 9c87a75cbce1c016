WITH names AS (
    SELECT DISTINCT regexp_replace(username, '^[ \t]+|[ \t]+$', '', 'g') AS name
    FROM score_imports
)
SELECT n.name, MIN(a.id) AS id, COUNT(a.id) AS holders
FROM names n LEFT JOIN accounts a ON a.username = n.name
WHERE n.name IS NOT NULL AND n.name <> ''
GROUP BY n.name
