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
SELECT p.user_id,
       CAST(row_number() OVER w AS INTEGER) AS step,
       p.id AS prediction_id, p.match_id,
       COALESCE(strftime(f.kickoff_utc, '%Y-%m-%d'), '') AS day,
       p.points_earned AS points,
       CAST(COALESCE(a.imported_points, 0) + SUM(p.points_earned) OVER w AS BIGINT) AS running
FROM predictions p
JOIN tf f ON f.id = p.match_id
LEFT JOIN accounts a ON a.id = p.user_id
WHERE p.points_earned IS NOT NULL
WINDOW w AS (PARTITION BY p.user_id ORDER BY f.kickoff_utc ASC NULLS LAST, p.match_id, p.id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
