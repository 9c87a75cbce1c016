SELECT p.match_id,
       bool_or(f.id IS NOT NULL) AS known,
       COUNT(*) AS predictions,
       COUNT(DISTINCT p.user_id) AS users,
       COUNT(*) FILTER (WHERE p.predicted_home > p.predicted_away) AS home_win,
       COUNT(*) FILTER (WHERE p.predicted_home = p.predicted_away) AS draw,
       COUNT(*) FILTER (WHERE p.predicted_home < p.predicted_away) AS away_win,
       COUNT(p.points_earned) AS scored,
       COUNT(*) FILTER (WHERE p.points_earned = 2) AS exact,
       AVG(p.points_earned) AS avg_points
FROM predictions p LEFT JOIN fixtures f ON f.id = p.match_id
GROUP BY p.match_id
