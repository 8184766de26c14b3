-- Room table after the logged hourly runs of the legacy upsert: a named room
-- holds what the last run whose window had a join to it computed from that
-- window alone, else the first run's full build; NULL rooms never match, so
-- the first build's NULL row and one NULL row per later run all remain.
WITH runs AS (
  SELECT started_at AS t, row_number() OVER (ORDER BY started_at, run_id) AS k
  FROM refresh_runs WHERE selector = 'hourly' AND status = 'success'),
first_run AS (SELECT t FROM runs WHERE k = 1),
win AS (
  SELECT r.k, e.*
  FROM runs r JOIN game_events e
    ON e.ingested_at <= r.t
   AND e.date_utc BETWEEN CAST(r.t AS DATE) - 1 AND CAST(r.t AS DATE)
   AND e.timestamp_utc BETWEEN date_trunc('hour', r.t) - INTERVAL 2 HOUR AND date_trunc('hour', r.t)
  WHERE r.k > 1),
last_room AS (
  SELECT room_id, max(k) AS k FROM win
  WHERE event_name = 'tournamentJoined' AND room_id IS NOT NULL GROUP BY room_id),
chosen AS (SELECT w.* EXCLUDE (k) FROM win w JOIN last_room l ON l.room_id = w.room_id AND l.k = w.k),
first_src AS (SELECT e.* FROM game_events e, first_run f WHERE e.ingested_at <= f.t),
named AS @rooms_fact_as_written(chosen),
first_rows AS @rooms_fact_as_written(first_src),
null_groups AS (
  SELECT k, date_utc, tournament_id, entry_fee, players_capacity, min(timestamp_utc) AS first_join
  FROM win WHERE event_name = 'tournamentJoined' AND room_id IS NULL
  GROUP BY k, date_utc, tournament_id, entry_fee, players_capacity),
null_rows AS (
  SELECT CAST(NULL AS BIGINT) AS room_id, max(tournament_id) AS tournament_id,
         max(players_capacity) AS players_capacity, max(entry_fee) AS entry_fee,
         max(first_join) AS room_open_time, CAST(NULL AS TIMESTAMP) AS room_closing_time,
         CAST(0 AS BIGINT) AS actual_players, CAST(0 AS BIGINT) AS total_coins_sink,
         CAST(0 AS BIGINT) AS total_coins_rewards, CAST(0 AS DOUBLE) AS avg_play_duration,
         CAST(NULL AS DOUBLE) AS room_open_duration, 0 AS is_closed, 0 AS is_full
  FROM null_groups GROUP BY k)
SELECT * FROM named WHERE room_id IS NOT NULL
UNION ALL
SELECT * FROM first_rows b
WHERE b.room_id IS NULL OR b.room_id NOT IN (SELECT room_id FROM last_room)
UNION ALL
SELECT * FROM null_rows
