-- Hourly games refresh, corrected: every date with a join to a room touched
-- by the window is rebuilt from all rows arrived by the run; other dates keep
-- the table built by the previous run.
WITH s_prev AS (SELECT * FROM game_events WHERE ingested_at <= TIMESTAMP '$previous'),
s_now AS (SELECT * FROM game_events WHERE ingested_at <= TIMESTAMP '$as_of'),
touched AS (
  SELECT DISTINCT room_id FROM s_now
  WHERE date_utc BETWEEN DATE '$start_date' AND DATE '$end_date'
    AND timestamp_utc BETWEEN TIMESTAMP '$start_time' AND TIMESTAMP '$end_time'),
affected AS (
  SELECT DISTINCT j.date_utc FROM s_now j JOIN touched t ON j.room_id IS NOT DISTINCT FROM t.room_id
  WHERE j.event_name = 'tournamentJoined'),
before AS @games_fact(s_prev),
after AS @games_fact(s_now)
SELECT * FROM after a WHERE EXISTS (SELECT 1 FROM affected d WHERE d.date_utc IS NOT DISTINCT FROM a.date_utc)
UNION ALL
SELECT * FROM before b WHERE NOT EXISTS (SELECT 1 FROM affected d WHERE d.date_utc IS NOT DISTINCT FROM b.date_utc)
