-- Longest winning and losing run per player-day.
SELECT player_id, date_utc,
       max(CASE WHEN is_win = 1 THEN streak_length ELSE 0 END) AS max_reward_won_streak,
       max(CASE WHEN is_win = 0 THEN streak_length ELSE 0 END) AS max_losing_streak
FROM @streak_lengths(game_events) GROUP BY ALL
