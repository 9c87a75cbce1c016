WITH totals AS (
    SELECT a.id AS user_id,
           CAST(COALESCE(a.imported_points, 0) + COALESCE(e.earned, 0) AS BIGINT) AS points
    FROM accounts a
    LEFT JOIN (SELECT user_id, SUM(points_earned) AS earned FROM predictions
               WHERE points_earned IS NOT NULL GROUP BY user_id) e ON e.user_id = a.id
)
SELECT CAST(position AS INTEGER) AS position, user_id, username, points, CASE position WHEN 1 THEN '🥇' WHEN 2 THEN '🥈' WHEN 3 THEN '🥉' ELSE CAST(position AS VARCHAR) END AS medal
FROM (
    SELECT row_number() OVER (ORDER BY t.points DESC, a.id) AS position,
           a.id AS user_id, a.username, t.points
    FROM accounts a JOIN totals t ON t.user_id = a.id
    WHERE a.is_admin IS DISTINCT FROM 'True'
) r
