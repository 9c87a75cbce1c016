WITH tf AS (
    SELECT id,
           NULLIF(api_fixture_id, '') AS api_fixture_id,
           NULLIF(home_team, '') AS home_team,
           NULLIF(away_team, '') AS away_team,
           NULLIF(home_logo, '') AS home_logo,
           NULLIF(away_logo, '') AS away_logo,
           CASE
               WHEN regexp_full_match(kickoff_utc, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                   THEN timezone('UTC', try_cast(kickoff_utc AS TIMESTAMPTZ))
               WHEN regexp_full_match(kickoff_utc, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                   THEN try_cast(kickoff_utc AS TIMESTAMP)
               WHEN regexp_full_match(kickoff_utc, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                   THEN try_strptime(kickoff_utc, '%m/%d/%Y %H:%M')
           END AS kickoff_utc,
           NULLIF(competition, '') AS competition,
           NULLIF(status, '') AS status,
           home_goals,
           away_goals,
           scores_updated IS NOT DISTINCT FROM 'True' AS scores_updated
    FROM fixtures
),
rescored AS (
    SELECT p.id, p.user_id, p.match_id, p.predicted_home, p.predicted_away,
           CASE
               WHEN f.id IS NULL THEN p.points_earned
               WHEN p.predicted_home IS NULL OR p.predicted_away IS NULL THEN 0
               WHEN p.predicted_home = f.home_goals AND p.predicted_away = f.away_goals THEN 2
               WHEN CAST(p.predicted_home AS BIGINT) - p.predicted_away = CAST(f.home_goals AS BIGINT) - f.away_goals THEN 1
               ELSE 0
           END AS points_earned,
           timezone('UTC', p.submitted_at) AS submitted_at
    FROM predictions p
    LEFT JOIN tf f
      ON f.id = p.match_id AND f.status IN ('FT', 'AET', 'PEN')
     AND f.home_goals IS NOT NULL AND f.away_goals IS NOT NULL
)
SELECT * FROM rescored
