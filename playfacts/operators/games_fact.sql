-- Per-game fact, corrected: follow-ups match on non-null (player_id, room_id)
-- on any date; the score is the largest coalesce(finish, close, claim) over
-- every choice of one row per kind, an absent kind giving NULL.
WITH j AS (
  SELECT date_utc, player_id, tournament_id, room_id,
         min(timestamp_utc) AS joined_time, min(balance_before) AS balance_before,
         min(entry_fee) AS entry_fee, min(players_capacity) AS players_capacity,
         max(balance_before - entry_fee) AS net_max
  FROM game_events WHERE event_name = 'tournamentJoined'
  GROUP BY date_utc, player_id, tournament_id, room_id),
fu AS (SELECT * FROM game_events WHERE player_id IS NOT NULL AND room_id IS NOT NULL),
f AS (SELECT player_id, room_id, max(timestamp_utc) AS t, max(coalesce(play_duration, 0)) AS dur
      FROM fu WHERE event_name = 'tournamentFinished' GROUP BY player_id, room_id),
c AS (SELECT player_id, room_id, max(timestamp_utc) AS t, max(position) AS pos, max(reward) AS rew
      FROM fu WHERE event_name = 'tournamentRoomClosed' GROUP BY player_id, room_id),
r AS (SELECT player_id, room_id, max(timestamp_utc) AS t, max(coalesce(coins_claimed, 0)) AS coins
      FROM fu WHERE event_name = 'tournamentRewardClaimed' GROUP BY player_id, room_id),
fs AS (SELECT DISTINCT player_id, room_id, score FROM fu WHERE event_name = 'tournamentFinished'),
cs AS (SELECT DISTINCT player_id, room_id, score FROM fu WHERE event_name = 'tournamentRoomClosed'),
rs AS (SELECT DISTINCT player_id, room_id, score FROM fu WHERE event_name = 'tournamentRewardClaimed'),
g AS (SELECT DISTINCT player_id, room_id FROM j WHERE player_id IS NOT NULL AND room_id IS NOT NULL),
sc AS (
  SELECT g.player_id, g.room_id, max(coalesce(fs.score, cs.score, rs.score)) AS score
  FROM g
  LEFT JOIN fs ON g.player_id = fs.player_id AND g.room_id = fs.room_id
  LEFT JOIN cs ON g.player_id = cs.player_id AND g.room_id = cs.room_id
  LEFT JOIN rs ON g.player_id = rs.player_id AND g.room_id = rs.room_id
  GROUP BY g.player_id, g.room_id),
occ AS (SELECT room_id, count(DISTINCT player_id) AS n FROM game_events
        WHERE event_name = 'tournamentJoined' AND room_id IS NOT NULL GROUP BY room_id)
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
LEFT JOIN f ON j.player_id = f.player_id AND j.room_id = f.room_id
LEFT JOIN c ON j.player_id = c.player_id AND j.room_id = c.room_id
LEFT JOIN r ON j.player_id = r.player_id AND j.room_id = r.room_id
LEFT JOIN sc ON j.player_id = sc.player_id AND j.room_id = sc.room_id
LEFT JOIN occ ON j.room_id = occ.room_id
