WITH totals AS (
    SELECT a.id AS user_id,
           CAST(COALESCE(a.imported_points, 0) + COALESCE(e.earned, 0) AS BIGINT) AS points
    FROM accounts a
    LEFT JOIN (SELECT user_id, SUM(points_earned) AS earned FROM predictions
               WHERE points_earned IS NOT NULL GROUP BY user_id) e ON e.user_id = a.id
)
SELECT user_id, points FROM totals
