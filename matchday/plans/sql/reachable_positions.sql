WITH sums AS (
    SELECT p.user_id,
           SUM(CASE WHEN f.id IS NULL OR f.status IN ('FT', 'AET', 'PEN') THEN p.points_earned END) AS earned,
           SUM(CASE WHEN f.id IS NOT NULL AND (f.status IS NULL OR f.status NOT IN ('FT', 'AET', 'PEN'))
                     AND p.predicted_home IS NOT NULL AND p.predicted_away IS NOT NULL THEN 2 ELSE 0 END) AS ahead
    FROM predictions p LEFT JOIN fixtures f ON f.id = p.match_id
    GROUP BY p.user_id
),
players AS (
    SELECT a.id AS user_id, a.username,
           CAST(COALESCE(a.imported_points, 0) + COALESCE(s.earned, 0) AS BIGINT) AS min_points,
           CAST(COALESCE(a.imported_points, 0) + COALESCE(s.earned, 0) + COALESCE(s.ahead, 0) AS BIGINT) AS max_points
    FROM accounts a LEFT JOIN sums s ON s.user_id = a.id
    WHERE a.is_admin IS DISTINCT FROM 'True'
)
SELECT user_id, username, min_points, max_points,
       CAST(1 + (SELECT COUNT(*) FROM players o WHERE o.user_id <> p.user_id
                 AND (o.min_points > p.max_points OR (o.min_points = p.max_points AND o.user_id < p.user_id))) AS INTEGER) AS best_position,
       CAST(1 + (SELECT COUNT(*) FROM players o WHERE o.user_id <> p.user_id
                 AND (o.max_points > p.min_points OR (o.max_points = p.min_points AND o.user_id < p.user_id))) AS INTEGER) AS worst_position
FROM players p
