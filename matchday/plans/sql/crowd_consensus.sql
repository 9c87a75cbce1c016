WITH pairs AS (
    SELECT match_id, predicted_home, predicted_away, COUNT(*) AS votes
    FROM predictions
    WHERE predicted_home IS NOT NULL AND predicted_away IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY votes DESC, predicted_home, predicted_away) AS rn,
           SUM(votes) OVER (PARTITION BY match_id) AS total
    FROM pairs
)
SELECT match_id, predicted_home AS top_home, predicted_away AS top_away, votes,
       CAST(votes AS DOUBLE) / total AS share
FROM ranked WHERE rn = 1
