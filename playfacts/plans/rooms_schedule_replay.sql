-- Room table after the logged hourly runs (corrected): each room holds its
-- fact over the rows arrived by the last run whose window touched it while it
-- had a join, else by the first run. Windows are found by a direct range join.
WITH runs AS (
  SELECT started_at AS t, row_number() OVER (ORDER BY started_at, run_id) AS k
  FROM refresh_runs WHERE selector = 'hourly' AND status = 'success'),
first_run AS (SELECT t FROM runs WHERE k = 1),
touched AS (
  SELECT DISTINCT r.t, e.room_id
  FROM runs r JOIN game_events e
    ON e.ingested_at <= r.t
   AND e.date_utc BETWEEN CAST(r.t AS DATE) - 1 AND CAST(r.t AS DATE)
   AND e.timestamp_utc BETWEEN date_trunc('hour', r.t) - INTERVAL 2 HOUR AND date_trunc('hour', r.t)
  WHERE r.k > 1),
first_join AS (
  SELECT room_id, min(ingested_at) AS a FROM game_events
  WHERE event_name = 'tournamentJoined' GROUP BY room_id),
later_cut AS (
  SELECT t.room_id, max(t.t) AS cut FROM touched t
  JOIN first_join f ON f.room_id IS NOT DISTINCT FROM t.room_id
  WHERE f.a <= t.t GROUP BY t.room_id),
cuts AS (
  SELECT f.room_id, coalesce(l.cut, (SELECT t FROM first_run)) AS cut
  FROM first_join f LEFT JOIN later_cut l ON l.room_id IS NOT DISTINCT FROM f.room_id
  WHERE l.cut IS NOT NULL OR f.a <= (SELECT t FROM first_run)),
scoped AS (
  SELECT e.* FROM game_events e JOIN cuts c ON c.room_id IS NOT DISTINCT FROM e.room_id
  WHERE e.ingested_at <= c.cut)
SELECT * FROM @rooms_fact(scoped)
