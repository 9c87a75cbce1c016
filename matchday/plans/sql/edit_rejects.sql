WITH checked AS (
    SELECT e.edit_id, e.match_id, e.status,
           CASE
               WHEN e.match_id IS NULL OR f.id IS NULL THEN 'unknown_match'
               WHEN e.status IS NULL OR e.status NOT IN ('NS', '1H', 'HT', '2H', 'FT', 'AET', 'PEN') THEN 'bad_status'
               WHEN e.home_goals IS NULL OR e.away_goals IS NULL
                    OR e.home_goals NOT BETWEEN 0 AND 30 OR e.away_goals NOT BETWEEN 0 AND 30 THEN 'bad_goals'
               WHEN e.kickoff_utc IS NULL THEN 'no_kickoff'
           END AS reason
    FROM match_edits e LEFT JOIN fixtures f ON f.id = e.match_id
    WHERE e.action = 'edit'
)
SELECT * FROM checked WHERE reason IS NOT NULL
