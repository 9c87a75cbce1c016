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
today AS (
    SELECT a.id AS user_id, CAST(COALESCE(e.earned, 0) AS BIGINT) AS points
    FROM accounts a
    LEFT JOIN (SELECT p.user_id, SUM(p.points_earned) AS earned
               FROM predictions p JOIN tf f ON f.id = p.match_id
               WHERE p.points_earned IS NOT NULL AND f.kickoff_utc >= TIMESTAMP '2026-07-10 00:00:00'
               GROUP BY p.user_id) e ON e.user_id = a.id
)
SELECT CAST(position AS INTEGER) AS position, user_id, username, points, CASE position WHEN 1 THEN '🥇' WHEN 2 THEN '🥈' WHEN 3 THEN '🥉' ELSE CAST(position AS VARCHAR) END AS medal
FROM (
    SELECT row_number() OVER (ORDER BY t.points DESC, a.id) AS position,
           a.id AS user_id, a.username, t.points
    FROM accounts a JOIN today t ON t.user_id = a.id
    WHERE a.is_admin IS DISTINCT FROM 'True'
) r
