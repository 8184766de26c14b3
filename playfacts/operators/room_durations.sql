-- Mean play duration of the finishes per room.
SELECT room_id, avg(play_duration) AS avg_play_duration
FROM game_events WHERE event_name = 'tournamentFinished' GROUP BY room_id
