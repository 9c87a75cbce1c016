WITH pairs AS (SELECT DISTINCT user_id, match_id FROM submissions),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, match_id ORDER BY id) AS rn FROM predictions
)
SELECT k.user_id, k.match_id, p.id, p.predicted_home, p.predicted_away, p.points_earned
FROM pairs k LEFT JOIN firsts p ON p.user_id = k.user_id AND p.match_id = k.match_id AND p.rn = 1
