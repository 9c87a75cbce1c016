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
totals AS (
    SELECT a.id AS user_id,
           CAST(COALESCE(a.imported_points, 0) + COALESCE(e.earned, 0) AS BIGINT) AS points
    FROM accounts a
    LEFT JOIN (SELECT user_id, SUM(points_earned) AS earned FROM predictions
               WHERE points_earned IS NOT NULL GROUP BY user_id) e ON e.user_id = a.id
),
today AS (
    SELECT a.id AS user_id, CAST(COALESCE(e.earned, 0) AS BIGINT) AS points
    FROM accounts a
    LEFT JOIN (SELECT p.user_id, SUM(p.points_earned) AS earned
               FROM predictions p JOIN tf f ON f.id = p.match_id
               WHERE p.points_earned IS NOT NULL AND f.kickoff_utc >= TIMESTAMP '2026-07-10 00:00:00'
               GROUP BY p.user_id) e ON e.user_id = a.id
),
counts AS (
    SELECT a.id AS user_id,
           COUNT(p.points_earned) AS scored,
           COUNT(*) FILTER (WHERE p.points_earned = 2) AS exact,
           COUNT(*) FILTER (WHERE p.points_earned = 1) AS diff,
           COUNT(*) FILTER (WHERE p.points_earned = 0) AS wrong
    FROM accounts a LEFT JOIN predictions p ON p.user_id = a.id
    GROUP BY a.id
),
kpis AS (
    SELECT c.user_id, t.points AS total, d.points AS today,
           CAST(round_even(CAST(c.exact AS DOUBLE) / NULLIF(c.scored, 0) * 100, 0) AS INTEGER) AS exact_rate
    FROM counts c JOIN totals t USING (user_id) JOIN today d USING (user_id)
),
ranked AS (
    SELECT a.id AS user_id, a.username,
           row_number() OVER (ORDER BY t.points DESC, a.id) AS position,
           row_number() OVER (ORDER BY d.points DESC, a.id) AS daily_position
    FROM accounts a JOIN totals t ON t.user_id = a.id JOIN today d ON d.user_id = a.id
    WHERE a.is_admin IS DISTINCT FROM 'True'
),
counts_today AS (
    SELECT COUNT(*) AS n FROM tf
    WHERE kickoff_utc >= TIMESTAMP '2026-07-10 00:00:00'
      AND kickoff_utc < TIMESTAMP '2026-07-10 00:00:00' + INTERVAL 1 DAY
),
counts_upcoming AS (
    SELECT LEAST(COUNT(*), 6) AS n FROM tf
    WHERE kickoff_utc >= TIMESTAMP '2026-07-10 00:00:00' + INTERVAL 1 DAY
      AND kickoff_utc < TIMESTAMP '2026-07-10 00:00:00' + INTERVAL 8 DAY
)
SELECT r.user_id, r.username, k.total, k.today, k.exact_rate,
       COALESCE(CAST(k.exact_rate AS VARCHAR) || '%', '—') AS rate_label,
       CAST(r.position AS INTEGER) AS position,
       CASE r.position WHEN 1 THEN '🥇' WHEN 2 THEN '🥈' WHEN 3 THEN '🥉' ELSE CAST(r.position AS VARCHAR) END AS medal,
       CAST(r.daily_position AS INTEGER) AS daily_position,
       (SELECT n FROM counts_today) AS today_matches,
       (SELECT n FROM counts_upcoming) AS upcoming
FROM ranked r JOIN kpis k USING (user_id)
