-- Hourly games refresh as the legacy job does it: the fact recomputed from
-- the two-hour window alone replaces every date it yields.
WITH s_prev AS (SELECT * FROM game_events WHERE ingested_at <= TIMESTAMP '$previous'),
win AS (
  SELECT * FROM game_events WHERE ingested_at <= TIMESTAMP '$as_of'
    AND date_utc BETWEEN DATE '$start_date' AND DATE '$end_date'
    AND timestamp_utc BETWEEN TIMESTAMP '$start_time' AND TIMESTAMP '$end_time'),
before AS @games_fact_as_written_prev(s_prev),
after AS @games_fact_as_written(win)
SELECT * FROM after
UNION ALL
SELECT * FROM before b WHERE NOT EXISTS (SELECT 1 FROM after a WHERE a.date_utc IS NOT DISTINCT FROM b.date_utc)
