-- Player-day table after the logged nightly runs: each date holds the fact
-- over the rows arrived by the last run covering it (yesterday or today of
-- the run, with rows by then), else by the first run.
WITH runs AS (
  SELECT started_at AS t, row_number() OVER (ORDER BY started_at, run_id) AS k
  FROM refresh_runs WHERE selector = 'daily' AND status = 'success'),
first_run AS (SELECT t FROM runs WHERE k = 1),
covered AS (
  SELECT e.date_utc, max(r.t) AS cut
  FROM runs r JOIN game_events e
    ON e.date_utc BETWEEN CAST(r.t AS DATE) - 1 AND CAST(r.t AS DATE) AND e.ingested_at <= r.t
  WHERE r.k > 1 GROUP BY e.date_utc),
first_dates AS (
  SELECT DISTINCT date_utc FROM game_events WHERE ingested_at <= (SELECT t FROM first_run)),
cuts AS (
  SELECT date_utc, cut FROM covered
  UNION ALL
  SELECT f.date_utc, (SELECT t FROM first_run) FROM first_dates f
  WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.date_utc IS NOT DISTINCT FROM f.date_utc)),
scoped AS (
  SELECT e.* FROM game_events e JOIN cuts c ON c.date_utc IS NOT DISTINCT FROM e.date_utc
  WHERE e.ingested_at <= c.cut)
SELECT * FROM @daily_player_fact(scoped)
