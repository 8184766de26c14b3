-- Per successful hourly run: rows its window range holds, rows it saw by its
-- clock, rows (and joins) that arrived after it.
WITH r AS (SELECT run_id, started_at AS t FROM refresh_runs
           WHERE selector = 'hourly' AND status = 'success'),
w AS (
  SELECT r.run_id, e.ingested_at <= r.t AS seen, e.event_name
  FROM r JOIN game_events e
    ON e.date_utc BETWEEN CAST(r.t AS DATE) - 1 AND CAST(r.t AS DATE)
   AND e.timestamp_utc BETWEEN date_trunc('hour', r.t) - INTERVAL 2 HOUR AND date_trunc('hour', r.t))
SELECT r.run_id, r.t AS started_at,
       count(w.run_id) AS window_rows,
       count(*) FILTER (WHERE w.seen) AS seen_rows,
       count(w.run_id) - count(*) FILTER (WHERE w.seen) AS late_rows,
       count(*) FILTER (WHERE NOT w.seen AND w.event_name = 'tournamentJoined') AS late_joins
FROM r LEFT JOIN w ON w.run_id = r.run_id
GROUP BY r.run_id, r.t
