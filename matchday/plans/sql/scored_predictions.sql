SELECT id, user_id, match_id, predicted_home, predicted_away, points_earned, timezone('UTC', submitted_at) AS submitted_at FROM predictions WHERE points_earned IS NOT NULL
