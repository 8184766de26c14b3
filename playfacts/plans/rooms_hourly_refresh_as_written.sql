-- Hourly rooms refresh as the legacy job does it: values from the window
-- alone replace stored rows of the same non-null room; NULL never matches.
WITH s_prev AS (SELECT * FROM game_events WHERE ingested_at <= TIMESTAMP '$previous'),
win AS (
  SELECT * FROM game_events WHERE ingested_at <= TIMESTAMP '$as_of'
    AND date_utc BETWEEN DATE '$start_date' AND DATE '$end_date'
    AND timestamp_utc BETWEEN TIMESTAMP '$start_time' AND TIMESTAMP '$end_time'),
before AS @rooms_fact_as_written(s_prev),
upd AS @rooms_fact_as_written(win)
SELECT * FROM upd
UNION ALL
SELECT * FROM before b WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.room_id = b.room_id)
