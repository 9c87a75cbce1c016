WITH tf AS (
    SELECT id, status, home_goals, away_goals,
           CASE WHEN api_fixture_id <> '' THEN MIN(id) OVER (PARTITION BY api_fixture_id) ELSE id END AS kept_id
    FROM fixtures
),
moved AS (
    SELECT p.* REPLACE (f.kept_id AS match_id)
    FROM predictions p JOIN tf f ON f.id = p.match_id
    WHERE p.user_id IN (SELECT id FROM accounts)
),
latest AS (
    SELECT * FROM moved
    QUALIFY row_number() OVER (PARTITION BY user_id, match_id ORDER BY submitted_at DESC, id) = 1
)
SELECT p.id, p.user_id, p.match_id, p.predicted_home, p.predicted_away,
       CASE
           WHEN f.id IS NULL THEN p.points_earned
           WHEN p.predicted_home IS NULL OR p.predicted_away IS NULL THEN 0
           WHEN p.predicted_home = f.home_goals AND p.predicted_away = f.away_goals THEN 2
           WHEN CAST(p.predicted_home AS BIGINT) - p.predicted_away = CAST(f.home_goals AS BIGINT) - f.away_goals THEN 1
           ELSE 0
       END AS points_earned,
       timezone('UTC', p.submitted_at) AS submitted_at
FROM latest p
LEFT JOIN tf f
  ON f.id = p.match_id AND f.status IN ('FT', 'AET', 'PEN')
 AND f.home_goals IS NOT NULL AND f.away_goals IS NOT NULL
