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
per_day AS (
    SELECT p.user_id, CAST(f.kickoff_utc AS DATE) AS day,
           CAST(SUM(p.points_earned) AS BIGINT) AS points, COUNT(*) AS predictions
    FROM predictions p JOIN tf f ON f.id = p.match_id
    WHERE p.points_earned IS NOT NULL AND f.kickoff_utc IS NOT NULL
    GROUP BY p.user_id, CAST(f.kickoff_utc AS DATE)
)
SELECT d.user_id, d.day, d.points, d.predictions,
       CAST(COALESCE(a.imported_points, 0)
            + SUM(d.points) OVER (PARTITION BY d.user_id ORDER BY d.day) AS BIGINT) AS running
FROM per_day d LEFT JOIN accounts a ON a.id = d.user_id
