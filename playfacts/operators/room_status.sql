-- Minutes open, closed flag and full flag of each room with a join.
SELECT room_id, room_open_duration, is_closed, is_full FROM @rooms_fact(game_events)
