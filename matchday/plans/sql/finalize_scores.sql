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
last_final AS (
    SELECT match_id,
           arg_max({'status': status, 'home': home_goals, 'away': away_goals}, edit_id) AS e
    FROM match_edits
    WHERE action = 'edit' AND status IN ('FT', 'AET', 'PEN') AND match_id IN (SELECT id FROM tf)
    GROUP BY match_id
)
SELECT f.id, f.api_fixture_id, f.home_team, f.away_team, f.home_logo, f.away_logo, f.kickoff_utc,
       f.competition,
       CASE WHEN e.match_id IS NULL THEN f.status ELSE e.e.status END AS status,
       CASE WHEN e.match_id IS NULL THEN f.home_goals ELSE e.e.home END AS home_goals,
       CASE WHEN e.match_id IS NULL THEN f.away_goals ELSE e.e.away END AS away_goals,
       f.scores_updated OR e.match_id IS NOT NULL AS scores_updated
FROM tf f LEFT JOIN last_final e ON e.match_id = f.id
