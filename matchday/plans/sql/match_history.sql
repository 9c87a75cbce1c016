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
       CAST(row_number() OVER (PARTITION BY p.user_id
            ORDER BY f.kickoff_utc DESC NULLS LAST, p.match_id, p.id) AS INTEGER) AS row_no,
       p.id AS prediction_id, p.match_id,
       COALESCE(strftime(f.kickoff_utc, '%d %b %Y'), '—') AS date,
       f.competition,
       COALESCE(f.home_team, '') || ' vs ' || COALESCE(f.away_team, '') AS fixture,
       COALESCE(CAST(p.predicted_home AS VARCHAR), '?') || '–' || COALESCE(CAST(p.predicted_away AS VARCHAR), '?') AS prediction,
       CASE WHEN f.home_goals IS NOT NULL
            THEN CAST(f.home_goals AS VARCHAR) || '–' || COALESCE(CAST(f.away_goals AS VARCHAR), '?')
            ELSE '—' END AS result,
       p.points_earned AS points
FROM predictions p JOIN tf f ON f.id = p.match_id
WHERE f.status IN ('FT', 'AET', 'PEN')
