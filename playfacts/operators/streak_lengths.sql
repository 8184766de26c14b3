-- Length of every winning and losing run.
SELECT player_id, date_utc, streak_group, is_win, count(*) AS streak_length
FROM @streak_groups(game_events) GROUP BY ALL
