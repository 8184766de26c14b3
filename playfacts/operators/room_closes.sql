-- Latest close per room.
SELECT room_id, max(timestamp_utc) AS room_closing_time
FROM game_events WHERE event_name = 'tournamentRoomClosed' GROUP BY room_id
