-- Rows stored before the cutoff, with each day that later rows touch replaced
-- by those later rows.
WITH late AS (SELECT * FROM (@read_events_validated(game_events)) WHERE ingested_at >= TIMESTAMP '$as_of'),
late_days AS (SELECT DISTINCT date_utc FROM late)
SELECT * FROM late
UNION ALL
SELECT * FROM (@read_events_validated(game_events)) e
WHERE e.ingested_at < TIMESTAMP '$as_of'
  AND NOT EXISTS (SELECT 1 FROM late_days d WHERE d.date_utc IS NOT DISTINCT FROM e.date_utc)
