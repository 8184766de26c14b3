-- Hourly rooms refresh, corrected: rooms touched by the window are recomputed
-- from all their rows arrived by the run and replace their stored rows.
WITH s_prev AS (SELECT * FROM game_events WHERE ingested_at <= TIMESTAMP '$previous'),
s_now AS (SELECT * FROM game_events WHERE ingested_at <= TIMESTAMP '$as_of'),
touched AS (
  SELECT DISTINCT room_id FROM s_now
  WHERE date_utc BETWEEN DATE '$start_date' AND DATE '$end_date'
    AND timestamp_utc BETWEEN TIMESTAMP '$start_time' AND TIMESTAMP '$end_time'),
before AS @rooms_fact(s_prev),
after AS @rooms_fact(s_now),
upd AS (SELECT * FROM after a WHERE EXISTS (SELECT 1 FROM touched t WHERE t.room_id IS NOT DISTINCT FROM a.room_id))
SELECT * FROM upd
UNION ALL
SELECT * FROM before b WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.room_id IS NOT DISTINCT FROM b.room_id)
