-- Rooms opened a day or more before the run clock and never closed, from the
-- rows arrived by then.
WITH s AS (SELECT * FROM game_events WHERE ingested_at <= TIMESTAMP '$as_of' AND room_id IS NOT NULL)
SELECT room_id, max(tournament_id) AS tournament_id, min(timestamp_utc) AS room_open_time,
       count(DISTINCT player_id) AS players
FROM s WHERE event_name = 'tournamentJoined'
  AND room_id NOT IN (SELECT room_id FROM s WHERE event_name = 'tournamentRoomClosed')
GROUP BY room_id
HAVING min(timestamp_utc) <= TIMESTAMP '$as_of' - INTERVAL 1 DAY
