-- Per-room fact, corrected: one row per room_id among joins (NULL one row).
WITH j AS (
  SELECT room_id,
         max(tournament_id) AS tournament_id,
         max(players_capacity) AS players_capacity,
         max(entry_fee) AS entry_fee,
         min(timestamp_utc) AS room_open_time,
         min(players_capacity) AS min_cap,
         count(DISTINCT player_id) AS players,
         sum(coins_spent) AS sink
  FROM game_events WHERE event_name = 'tournamentJoined' GROUP BY room_id),
c AS (SELECT room_id, max(timestamp_utc) AS close_time FROM game_events
      WHERE event_name = 'tournamentRoomClosed' AND room_id IS NOT NULL GROUP BY room_id),
r AS (SELECT room_id, sum(coins_claimed) AS rewards FROM game_events
      WHERE event_name = 'tournamentRewardClaimed' AND room_id IS NOT NULL GROUP BY room_id),
d AS (SELECT room_id, avg(play_duration) AS dur FROM game_events
      WHERE event_name = 'tournamentFinished' AND room_id IS NOT NULL GROUP BY room_id)
SELECT j.room_id, j.tournament_id, j.players_capacity, j.entry_fee, j.room_open_time,
       c.close_time AS room_closing_time,
       CAST(CASE WHEN j.room_id IS NULL THEN 0 ELSE j.players END AS BIGINT) AS actual_players,
       CAST(CASE WHEN j.room_id IS NULL THEN 0 ELSE coalesce(j.sink, 0) END AS BIGINT) AS total_coins_sink,
       CAST(coalesce(r.rewards, 0) AS BIGINT) AS total_coins_rewards,
       CAST(coalesce(d.dur, 0) AS DOUBLE) AS avg_play_duration,
       date_sub('second', j.room_open_time, c.close_time) / 60.0 AS room_open_duration,
       CASE WHEN c.close_time IS NOT NULL THEN 1 ELSE 0 END AS is_closed,
       CASE WHEN j.room_id IS NOT NULL AND j.players >= j.min_cap THEN 1 ELSE 0 END AS is_full
FROM j
LEFT JOIN c ON j.room_id = c.room_id
LEFT JOIN r ON j.room_id = r.room_id
LEFT JOIN d ON j.room_id = d.room_id
