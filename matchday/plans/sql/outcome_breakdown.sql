WITH counts AS (
    SELECT a.id AS user_id,
           COUNT(p.points_earned) AS scored,
           COUNT(*) FILTER (WHERE p.points_earned = 2) AS exact,
           COUNT(*) FILTER (WHERE p.points_earned = 1) AS diff,
           COUNT(*) FILTER (WHERE p.points_earned = 0) AS wrong
    FROM accounts a LEFT JOIN predictions p ON p.user_id = a.id
    GROUP BY a.id
)
SELECT user_id, 'Exact (2pts)' AS category, exact AS count FROM counts WHERE scored > 0
UNION ALL SELECT user_id, 'Goal Diff (1pt)', diff FROM counts WHERE scored > 0
UNION ALL SELECT user_id, 'Wrong (0pts)', wrong FROM counts WHERE scored > 0
