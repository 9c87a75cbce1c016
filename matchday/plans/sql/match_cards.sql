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
SELECT id,
       CASE
           WHEN status IN ('FT', 'AET', 'PEN') AND home_goals IS NOT NULL
               THEN CAST(home_goals AS VARCHAR) || ' – ' || COALESCE(CAST(away_goals AS VARCHAR), '?')
           WHEN status IN ('1H', '2H', 'HT', 'ET', 'P')
               THEN CAST(COALESCE(home_goals, 0) AS VARCHAR) || ' – ' || CAST(COALESCE(away_goals, 0) AS VARCHAR)
           ELSE 'vs'
       END AS score,
       CASE
           WHEN status IN ('FT', 'AET', 'PEN') AND home_goals IS NOT NULL THEN status
           WHEN status IN ('1H', '2H', 'HT', 'ET', 'P') THEN 'LIVE'
           ELSE 'Scheduled'
       END AS state,
       COALESCE(strftime(kickoff_utc, '%d %b %Y  %H:%M UTC'), 'TBD') AS "when"
FROM tf
