-- Streak starts and groups. Identical copies are collapsed first so that the
-- order is total; a copy after the first is never a start.
WITH d AS (
  SELECT player_id, date_utc, room_id, timestamp_utc, event_id,
         CASE WHEN position = 0 THEN 1 ELSE 0 END AS is_win, count(*) AS mult
  FROM game_events WHERE event_name = 'tournamentRoomClosed' GROUP BY ALL),
s AS (
  SELECT *, CASE WHEN is_win = 1 AND coalesce(lag(is_win) OVER w, 0) = 0 THEN 1 ELSE 0 END AS st
  FROM d WINDOW w AS (PARTITION BY player_id, date_utc ORDER BY timestamp_utc, event_id)),
g AS (
  SELECT *, sum(st) OVER (PARTITION BY player_id, date_utc ORDER BY timestamp_utc, event_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM s),
e AS (SELECT *, unnest(range(1, CAST(mult AS BIGINT) + 1)) AS k FROM g)
SELECT player_id, date_utc, room_id, timestamp_utc, event_id, is_win,
       CASE WHEN k = 1 THEN st ELSE 0 END AS streak_start, CAST(grp AS BIGINT) AS streak_group
FROM e
