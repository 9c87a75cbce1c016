WITH guesses AS (
    SELECT * FROM (
        SELECT p.*, ROW_NUMBER() OVER (PARTITION BY p.user_id, p.match_id ORDER BY p.id) AS nth
        FROM predictions p
        WHERE p.user_id IN (SELECT id FROM accounts WHERE is_admin IS DISTINCT FROM 'True')
    )
    WHERE nth = 1 AND predicted_home IS NOT NULL AND predicted_away IS NOT NULL
),
pairs AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b,
           a.predicted_home = b.predicted_home AND a.predicted_away = b.predicted_away AS equal,
           a.submitted_at AS saved_a, b.submitted_at AS saved_b
    FROM guesses a JOIN guesses b ON a.match_id = b.match_id AND a.user_id < b.user_id
)
SELECT user_a, user_b,
       COUNT(*) AS shared,
       COUNT(*) FILTER (WHERE equal) AS same,
       COUNT(*) FILTER (WHERE equal AND saved_a < saved_b) AS a_first,
       COUNT(*) FILTER (WHERE equal AND saved_b < saved_a) AS b_first
FROM pairs
GROUP BY user_a, user_b
HAVING COUNT(*) FILTER (WHERE equal) >= 3 AND COUNT(*) FILTER (WHERE equal) >= 0.5 * COUNT(*)
