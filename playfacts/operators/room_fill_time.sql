-- Per non-null room with a join: seconds from its first join to the first join
-- of the joiner that brought its distinct joiners up to its smallest capacity;
-- a room with no stated capacity never fills.
WITH joins AS (
  SELECT * FROM game_events WHERE event_name = 'tournamentJoined' AND room_id IS NOT NULL
), rooms AS (
  SELECT room_id, min(players_capacity) AS players_capacity,
         count(DISTINCT player_id) AS actual_players, min(timestamp_utc) AS room_open_time
  FROM joins GROUP BY room_id
), ranked AS (
  SELECT f.room_id, f.first_join, r.players_capacity,
         row_number() OVER (PARTITION BY f.room_id ORDER BY f.first_join, f.player_id) AS n
  FROM (SELECT room_id, player_id, min(timestamp_utc) AS first_join
        FROM joins WHERE player_id IS NOT NULL GROUP BY room_id, player_id) f
  JOIN rooms r USING (room_id)
)
SELECT r.room_id, r.players_capacity, r.actual_players, r.room_open_time,
       k.first_join AS room_filled_time,
       date_diff('microsecond', r.room_open_time, k.first_join) / 1e6 AS fill_seconds
FROM rooms r
LEFT JOIN ranked k ON k.room_id = r.room_id AND k.players_capacity IS NOT NULL
                   AND k.n = greatest(k.players_capacity, 1)
