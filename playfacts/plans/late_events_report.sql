-- Per day: rows, rows that no successful hourly run read in its window by
-- its clock, and joins among those.
WITH r AS (SELECT started_at AS t FROM refresh_runs WHERE selector = 'hourly' AND status = 'success'),
e AS (
  SELECT date_utc, event_name,
         EXISTS (SELECT 1 FROM r
                 WHERE g.ingested_at <= r.t
                   AND g.date_utc BETWEEN CAST(r.t AS DATE) - 1 AND CAST(r.t AS DATE)
                   AND g.timestamp_utc BETWEEN date_trunc('hour', r.t) - INTERVAL 2 HOUR
                                           AND date_trunc('hour', r.t)) AS caught
  FROM game_events g)
SELECT date_utc, count(*) AS total_rows,
       count(*) FILTER (WHERE NOT caught) AS missed_rows,
       count(*) FILTER (WHERE NOT caught AND event_name = 'tournamentJoined') AS missed_joins
FROM e GROUP BY date_utc
