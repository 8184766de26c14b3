-- Games in play in every hour: at the hour itself and at each start within it.
WITH games AS (
  SELECT MIN(timestamp_utc) FILTER (WHERE event_name = 'tournamentJoined') AS b,
    MAX(timestamp_utc) FILTER (WHERE event_name = 'tournamentFinished') AS e
  FROM game_events WHERE player_id IS NOT NULL AND room_id IS NOT NULL GROUP BY player_id, room_id HAVING e > b
), hours AS (
  SELECT UNNEST(GENERATE_SERIES(DATE_TRUNC('hour', MIN(b)), MAX(e), INTERVAL 1 HOUR)) AS h FROM games
), active AS (
  SELECT h, GREATEST(b, h) AS b, LEAST(e, h + INTERVAL 1 HOUR) AS e FROM hours JOIN games ON b < h + INTERVAL 1 HOUR AND e > h
), levels AS (
  SELECT m.h, m.t, COUNT(*) AS n
  FROM (SELECT DISTINCT h, b AS t FROM active UNION SELECT h, h FROM hours) m JOIN active a ON a.h = m.h AND a.b <= m.t AND a.e > m.t
  GROUP BY m.h, m.t
), peaks AS (
  SELECT h, MAX(n) AS peak_games, ARG_MIN(t, (-n, t)) AS peak_time FROM levels GROUP BY h
)
SELECT h AS hour_start, COUNT(*) AS games, ANY_VALUE(peak_games) AS peak_games, ANY_VALUE(peak_time) AS peak_time,
  SUM(EPOCH_US(e) - EPOCH_US(b)) / 3600000000.0 AS avg_games
FROM active JOIN peaks USING (h) GROUP BY h
