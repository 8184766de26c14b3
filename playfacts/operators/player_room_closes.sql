-- Per-player room close events with score, position and reward.
SELECT timestamp_utc, date_utc, player_id, tournament_id, room_id, score, position, reward
FROM game_events WHERE event_name = 'tournamentRoomClosed'
