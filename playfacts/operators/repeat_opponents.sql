-- Pairs of players who entered two or more of the same rooms, and who placed better.
WITH places AS (
  SELECT player_id, room_id, MIN(position) FILTER (WHERE event_name = 'tournamentRoomClosed') AS place
  FROM game_events
  WHERE player_id IS NOT NULL AND room_id IS NOT NULL
  GROUP BY ALL
  HAVING COUNT(*) FILTER (WHERE event_name = 'tournamentJoined') > 0
)
SELECT
  a.player_id AS player_a,
  b.player_id AS player_b,
  COUNT(*) AS rooms_together,
  COUNT(*) FILTER (WHERE a.place < b.place) AS a_ahead,
  COUNT(*) FILTER (WHERE b.place < a.place) AS b_ahead
FROM places a JOIN places b ON a.room_id = b.room_id AND a.player_id < b.player_id
GROUP BY ALL
HAVING COUNT(*) > 1
