-- Earliest join per (date, tournament, room, fee, capacity).
SELECT date_utc, tournament_id, room_id, entry_fee, players_capacity,
       min(timestamp_utc) AS room_open_time
FROM game_events WHERE event_name = 'tournamentJoined'
GROUP BY date_utc, tournament_id, room_id, entry_fee, players_capacity
