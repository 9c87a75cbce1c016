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
SELECT CAST(kickoff_utc AS DATE) AS day,
       strftime(CAST(kickoff_utc AS DATE), '%A, %d %B %Y') AS label,
       COUNT(*) AS matches,
       list(id ORDER BY kickoff_utc, id) AS ids,
       CAST(kickoff_utc AS DATE) = DATE '2026-07-10' AS is_today
FROM tf
WHERE kickoff_utc >= TIMESTAMP '2026-07-10 12:00:00' - INTERVAL 24 HOUR
GROUP BY CAST(kickoff_utc AS DATE)
