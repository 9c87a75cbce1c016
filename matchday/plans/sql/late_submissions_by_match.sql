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
distinct_subs AS (SELECT DISTINCT ON (seq) * FROM submissions)
SELECT s.match_id, COUNT(*) AS submissions,
       bool_or(f.kickoff_utc IS NULL) AS unknown,
       COUNT(*) FILTER (WHERE timezone('UTC', s.submitted_at) >= f.kickoff_utc) AS locked,
       COUNT(*) FILTER (WHERE timezone('UTC', s.submitted_at) = f.kickoff_utc) AS at_kickoff
FROM distinct_subs s LEFT JOIN tf f ON f.id = s.match_id
GROUP BY s.match_id
