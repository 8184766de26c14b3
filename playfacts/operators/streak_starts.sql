-- Closes that start a winning run.
SELECT player_id, date_utc, room_id, timestamp_utc, event_id, is_win, streak_start
FROM @streak_groups(game_events)
