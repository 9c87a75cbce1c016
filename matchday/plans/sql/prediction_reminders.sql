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
)
SELECT a.id AS user_id, a.username, count(*) AS missing,
       first(f.id ORDER BY f.kickoff_utc, f.id) AS next_match_id,
       min(f.kickoff_utc) AS next_kickoff
FROM accounts a
CROSS JOIN (SELECT id, kickoff_utc FROM tf WHERE kickoff_utc > TIMESTAMP '2026-07-10 12:00:00') f
WHERE a.is_admin IS DISTINCT FROM 'True'
  AND NOT EXISTS (SELECT 1 FROM predictions p WHERE p.user_id = a.id AND p.match_id = f.id)
GROUP BY a.id, a.username
