-- Game table after the logged hourly runs (corrected): each date holds the
-- games built from the rows arrived by the last run that rebuilt it (one that
-- touched a room with a join on that date, arrived by then), else by the
-- first run. Each distinct cut-off gets its own copy of the rows arrived by it.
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
affected AS (
  SELECT j.date_utc, max(t.t) AS cut
  FROM touched t JOIN game_events j
    ON j.event_name = 'tournamentJoined' AND j.room_id IS NOT DISTINCT FROM t.room_id
   AND j.ingested_at <= t.t
  GROUP BY j.date_utc),
first_dates AS (
  SELECT DISTINCT date_utc FROM game_events
  WHERE event_name = 'tournamentJoined' AND ingested_at <= (SELECT t FROM first_run)),
cuts AS (
  SELECT date_utc, cut FROM affected
  UNION ALL
  SELECT f.date_utc, (SELECT t FROM first_run) FROM first_dates f
  WHERE NOT EXISTS (SELECT 1 FROM affected a WHERE a.date_utc IS NOT DISTINCT FROM f.date_utc)),
ev AS (
  SELECT e.*, c.cut FROM game_events e, (SELECT DISTINCT cut FROM cuts) c
  WHERE e.ingested_at <= c.cut),
j AS (
  SELECT cut, date_utc, player_id, tournament_id, room_id,
         min(timestamp_utc) AS joined_time, min(balance_before) AS balance_before,
         min(entry_fee) AS entry_fee, min(players_capacity) AS players_capacity,
         max(balance_before - entry_fee) AS net_max
  FROM ev WHERE event_name = 'tournamentJoined'
  GROUP BY cut, date_utc, player_id, tournament_id, room_id),
fu AS (SELECT * FROM ev WHERE player_id IS NOT NULL AND room_id IS NOT NULL),
f AS (SELECT cut, player_id, room_id, max(timestamp_utc) AS t, max(coalesce(play_duration, 0)) AS dur
      FROM fu WHERE event_name = 'tournamentFinished' GROUP BY ALL),
c AS (SELECT cut, player_id, room_id, max(timestamp_utc) AS t, max(position) AS pos, max(reward) AS rew
      FROM fu WHERE event_name = 'tournamentRoomClosed' GROUP BY ALL),
r AS (SELECT cut, player_id, room_id, max(timestamp_utc) AS t, max(coalesce(coins_claimed, 0)) AS coins
      FROM fu WHERE event_name = 'tournamentRewardClaimed' GROUP BY ALL),
fs AS (SELECT DISTINCT cut, player_id, room_id, score FROM fu WHERE event_name = 'tournamentFinished'),
cs AS (SELECT DISTINCT cut, player_id, room_id, score FROM fu WHERE event_name = 'tournamentRoomClosed'),
rs AS (SELECT DISTINCT cut, player_id, room_id, score FROM fu WHERE event_name = 'tournamentRewardClaimed'),
g AS (SELECT DISTINCT cut, player_id, room_id FROM j WHERE player_id IS NOT NULL AND room_id IS NOT NULL),
sc AS (
  SELECT g.cut, g.player_id, g.room_id, max(coalesce(fs.score, cs.score, rs.score)) AS score
  FROM g
  LEFT JOIN fs ON g.cut = fs.cut AND g.player_id = fs.player_id AND g.room_id = fs.room_id
  LEFT JOIN cs ON g.cut = cs.cut AND g.player_id = cs.player_id AND g.room_id = cs.room_id
  LEFT JOIN rs ON g.cut = rs.cut AND g.player_id = rs.player_id AND g.room_id = rs.room_id
  GROUP BY ALL),
occ AS (SELECT cut, room_id, count(DISTINCT player_id) AS n FROM ev
        WHERE event_name = 'tournamentJoined' AND room_id IS NOT NULL GROUP BY ALL)
SELECT j.date_utc, j.player_id, j.joined_time,
       f.t AS submit_time, c.t AS room_close_time,
       CAST(coalesce(f.dur, 0) AS BIGINT) AS play_duration,
       j.balance_before,
       CAST(CASE WHEN r.t IS NOT NULL THEN j.net_max + r.coins END AS BIGINT) AS balance_after_claim,
       j.tournament_id, j.room_id, j.entry_fee, j.players_capacity,
       CAST(coalesce(occ.n, 0) AS BIGINT) AS actual_players_in_room,
       sc.score, c.pos AS position, c.rew AS reward,
       CASE WHEN r.t IS NOT NULL THEN 1 ELSE 0 END AS did_claim_reward,
       r.t AS claim_time
FROM j
JOIN cuts k ON k.cut = j.cut AND k.date_utc IS NOT DISTINCT FROM j.date_utc
LEFT JOIN f ON j.cut = f.cut AND j.player_id = f.player_id AND j.room_id = f.room_id
LEFT JOIN c ON j.cut = c.cut AND j.player_id = c.player_id AND j.room_id = c.room_id
LEFT JOIN r ON j.cut = r.cut AND j.player_id = r.player_id AND j.room_id = r.room_id
LEFT JOIN sc ON j.cut = sc.cut AND j.player_id = sc.player_id AND j.room_id = sc.room_id
LEFT JOIN occ ON j.cut = occ.cut AND j.room_id = occ.room_id
