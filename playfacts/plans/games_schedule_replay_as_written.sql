-- Game table after the logged hourly runs of the legacy refresh: a date holds
-- what the last run whose window had a join on it computed from that window
-- alone; dates no later run yielded keep the first run's full build. Every row
-- carries the occupancy range of the run it came from.
WITH runs AS (
  SELECT started_at AS t, row_number() OVER (ORDER BY started_at, run_id) AS k
  FROM refresh_runs WHERE selector = 'hourly' AND status = 'success'),
first_run AS (SELECT t FROM runs WHERE k = 1),
win AS (
  SELECT r.k, date_trunc('hour', r.t) - INTERVAL 2 HOUR AS lo, date_trunc('hour', r.t) AS hi, e.*
  FROM runs r JOIN game_events e
    ON e.ingested_at <= r.t
   AND e.date_utc BETWEEN CAST(r.t AS DATE) - 1 AND CAST(r.t AS DATE)
   AND e.timestamp_utc BETWEEN date_trunc('hour', r.t) - INTERVAL 2 HOUR AND date_trunc('hour', r.t)
  WHERE r.k > 1),
last_run AS (
  SELECT date_utc, max(k) AS k FROM win WHERE event_name = 'tournamentJoined' GROUP BY date_utc),
chosen AS (SELECT w.* EXCLUDE (k) FROM win w JOIN last_run l ON l.date_utc = w.date_utc AND l.k = w.k),
first_build AS (
  SELECT date_trunc('hour', f.t) - INTERVAL 2 HOUR AS lo, date_trunc('hour', f.t) AS hi, e.*
  FROM game_events e, first_run f
  WHERE e.ingested_at <= f.t
    AND NOT EXISTS (SELECT 1 FROM last_run l WHERE l.date_utc IS NOT DISTINCT FROM e.date_utc)),
src AS (SELECT * FROM chosen UNION ALL SELECT * FROM first_build),
j AS (
  SELECT date_utc, player_id, tournament_id, room_id,
         min(timestamp_utc) AS joined_time, min(balance_before) AS balance_before,
         min(entry_fee) AS entry_fee, min(players_capacity) AS players_capacity,
         max(balance_before - entry_fee) AS net_max
  FROM src WHERE event_name = 'tournamentJoined'
  GROUP BY date_utc, player_id, tournament_id, room_id),
fu AS (SELECT * FROM src WHERE player_id IS NOT NULL AND room_id IS NOT NULL AND date_utc IS NOT NULL),
f AS (SELECT player_id, room_id, date_utc, max(timestamp_utc) AS t, max(coalesce(play_duration, 0)) AS dur
      FROM fu WHERE event_name = 'tournamentFinished' GROUP BY ALL),
c AS (SELECT player_id, room_id, date_utc, max(timestamp_utc) AS t, max(position) AS pos, max(reward) AS rew
      FROM fu WHERE event_name = 'tournamentRoomClosed' GROUP BY ALL),
r AS (SELECT player_id, room_id, date_utc, max(timestamp_utc) AS t, max(coalesce(coins_claimed, 0)) AS coins
      FROM fu WHERE event_name = 'tournamentRewardClaimed' GROUP BY ALL),
fs AS (SELECT DISTINCT player_id, room_id, date_utc, score FROM fu WHERE event_name = 'tournamentFinished'),
cs AS (SELECT DISTINCT player_id, room_id, date_utc, score FROM fu WHERE event_name = 'tournamentRoomClosed'),
rs AS (SELECT DISTINCT player_id, room_id, date_utc, score FROM fu WHERE event_name = 'tournamentRewardClaimed'),
g AS (SELECT DISTINCT player_id, room_id, date_utc FROM j
      WHERE player_id IS NOT NULL AND room_id IS NOT NULL AND date_utc IS NOT NULL),
sc AS (
  SELECT g.player_id, g.room_id, g.date_utc, max(coalesce(fs.score, cs.score, rs.score)) AS score
  FROM g
  LEFT JOIN fs ON g.player_id = fs.player_id AND g.room_id = fs.room_id AND g.date_utc = fs.date_utc
  LEFT JOIN cs ON g.player_id = cs.player_id AND g.room_id = cs.room_id AND g.date_utc = cs.date_utc
  LEFT JOIN rs ON g.player_id = rs.player_id AND g.room_id = rs.room_id AND g.date_utc = rs.date_utc
  GROUP BY ALL),
occ AS (SELECT room_id, date_utc, count(DISTINCT player_id) AS n FROM src
        WHERE event_name = 'tournamentJoined' AND room_id IS NOT NULL AND date_utc IS NOT NULL
          AND timestamp_utc BETWEEN lo AND hi
        GROUP BY ALL)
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
LEFT JOIN f ON j.player_id = f.player_id AND j.room_id = f.room_id AND j.date_utc = f.date_utc
LEFT JOIN c ON j.player_id = c.player_id AND j.room_id = c.room_id AND j.date_utc = c.date_utc
LEFT JOIN r ON j.player_id = r.player_id AND j.room_id = r.room_id AND j.date_utc = r.date_utc
LEFT JOIN sc ON j.player_id = sc.player_id AND j.room_id = sc.room_id AND j.date_utc = sc.date_utc
LEFT JOIN occ ON j.room_id = occ.room_id AND j.date_utc = occ.date_utc
