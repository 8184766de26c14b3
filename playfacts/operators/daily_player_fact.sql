-- Player-day fact, corrected: one grouped pass over the events, and the longest runs of wins and
-- losses. A run of wins is numbered by the losses before it, and the other way round.
WITH named AS (  -- kind: NULL for rows without a player or a date, which only give an opening balance
  SELECT *, CASE WHEN player_id + date_part('year', date_utc) IS NOT NULL THEN event_name END AS kind FROM game_events),
closes AS (
  SELECT player_id, date_utc, timestamp_utc, event_id, position IS NOT DISTINCT FROM 0 AS won, count(*) AS copies
  FROM named WHERE kind = 'tournamentRoomClosed' GROUP BY ALL),
numbered AS (
  SELECT *, count(*) FILTER (won) OVER so_far AS wins, count(*) FILTER (NOT won) OVER so_far AS losses
  FROM closes WINDOW so_far AS (PARTITION BY player_id, date_utc ORDER BY timestamp_utc NULLS FIRST, event_id)),
runs AS (
  SELECT player_id, date_utc, won, sum(copies) AS length
  FROM numbered GROUP BY player_id, date_utc, won, CASE WHEN won THEN losses ELSE wins END),
longest AS (
  SELECT player_id, date_utc, max(length) FILTER (won) AS win_run, max(length) FILTER (NOT won) AS loss_run
  FROM runs GROUP BY player_id, date_utc)
SELECT player_id, date_utc,
  first(balance_before ORDER BY timestamp_utc NULLS FIRST, event_id) AS balance_day_start,
  last(balance_before ORDER BY timestamp_utc NULLS FIRST, event_id) FILTER (kind IS NOT NULL) AS balance_day_end,
  count(DISTINCT room_id) FILTER (kind IN ('tournamentFinished', 'tournamentRoomClosed')) AS matches_played,
  CAST(coalesce(sum(play_duration) FILTER (kind IN ('tournamentFinished', 'tournamentRoomClosed')), 0) AS BIGINT) AS total_matches_duration,
  count(DISTINCT room_id) FILTER (kind IN ('tournamentFinished', 'tournamentRoomClosed') AND position = 0) AS matches_won_reward,
  count(DISTINCT room_id) FILTER (kind = 'tournamentRewardClaimed') AS matches_claimed,
  CAST(coalesce(sum(coins_spent) FILTER (kind = 'tournamentJoined'), 0) AS BIGINT) AS coins_sink_tournaments,
  CAST(coalesce(sum(coins_claimed) FILTER (kind = 'tournamentRewardClaimed'), 0) AS BIGINT) AS coins_source_tournaments,
  coalesce(max(score) FILTER (kind IN ('tournamentFinished', 'tournamentRoomClosed')), 0) AS max_score,
  coalesce(avg(score) FILTER (kind IN ('tournamentFinished', 'tournamentRoomClosed')), 0) AS avg_score,
  coalesce(min(position) FILTER (kind IN ('tournamentFinished', 'tournamentRoomClosed')), 0) AS max_position,
  coalesce(avg(position) FILTER (kind IN ('tournamentFinished', 'tournamentRoomClosed')), 0) AS avg_position,
  CAST(coalesce(any_value(win_run), 0) AS BIGINT) AS max_reward_won_streak,
  CAST(coalesce(any_value(loss_run), 0) AS BIGINT) AS max_losing_streak,
  CAST(coalesce(sum(price_usd) FILTER (kind = 'purchase'), 0) AS DECIMAL(22, 2)) AS revenue,
  CAST(coalesce(sum(coins_claimed) FILTER (kind = 'purchase'), 0) AS BIGINT) AS coins_source_purchases
FROM named LEFT JOIN longest USING (player_id, date_utc)
GROUP BY player_id, date_utc
