-- Every close labelled a win (position 0) or a loss.
SELECT player_id, date_utc, room_id, timestamp_utc, event_id,
       CASE WHEN position = 0 THEN 1 ELSE 0 END AS is_win
FROM game_events WHERE event_name = 'tournamentRoomClosed'
