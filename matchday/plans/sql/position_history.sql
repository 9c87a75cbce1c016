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
span AS (SELECT MIN(CAST(kickoff_utc AS DATE)) AS d0, MAX(CAST(kickoff_utc AS DATE)) AS d1 FROM tf),
days AS (SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span WHERE d0 IS NOT NULL),
per_day AS (
    SELECT p.user_id, CAST(f.kickoff_utc AS DATE) AS day, SUM(p.points_earned) AS earned
    FROM predictions p JOIN tf f ON f.id = p.match_id
    WHERE p.points_earned IS NOT NULL AND f.kickoff_utc IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT d.day, a.id AS user_id,
           CAST(COALESCE(a.imported_points, 0)
                + COALESCE((SELECT SUM(earned) FROM per_day x WHERE x.user_id = a.id AND x.day <= d.day), 0) AS BIGINT) AS points
    FROM days d CROSS JOIN accounts a
    WHERE a.is_admin IS DISTINCT FROM 'True'
)
SELECT day, user_id, points,
       CAST(row_number() OVER (PARTITION BY day ORDER BY points DESC, user_id) AS INTEGER) AS position
FROM grid
