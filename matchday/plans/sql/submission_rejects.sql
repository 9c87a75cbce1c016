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
distinct_subs AS (SELECT DISTINCT ON (seq) * FROM submissions),
checked AS (
    SELECT s.seq, s.user_id, s.match_id, timezone('UTC', s.submitted_at) AS submitted_at,
           CASE
               WHEN a.id IS NULL THEN 'unknown_user'
               WHEN f.id IS NULL THEN 'unknown_match'
               WHEN f.kickoff_utc IS NULL THEN 'no_kickoff'
               WHEN s.predicted_home IS NULL OR s.predicted_away IS NULL
                    OR s.predicted_home NOT BETWEEN 0 AND 20 OR s.predicted_away NOT BETWEEN 0 AND 20 THEN 'bad_score'
               WHEN timezone('UTC', s.submitted_at) >= f.kickoff_utc THEN 'locked'
           END AS reason
    FROM distinct_subs s
    LEFT JOIN accounts a ON a.id = s.user_id
    LEFT JOIN tf f ON f.id = s.match_id
)
SELECT * FROM checked WHERE reason IS NOT NULL
