-- Gaps between each player's balance readings and the coin movements logged between them.
WITH once AS (
  SELECT DISTINCT event_id, timestamp_utc, player_id, balance_before,
    COALESCE(CASE
      WHEN event_name = 'tournamentJoined' THEN -coins_spent
      WHEN event_name IN ('tournamentRewardClaimed', 'purchase') THEN coins_claimed
    END, 0) AS moved
  FROM game_events
  WHERE player_id IS NOT NULL
), ledger AS (
  SELECT *, SUM(moved) OVER (PARTITION BY player_id ORDER BY timestamp_utc, event_id ROWS UNBOUNDED PRECEDING) - moved AS moved_before
  FROM once
), gaps AS (
  SELECT player_id, timestamp_utc,
    balance_before - moved_before - LAG(balance_before - moved_before)
      OVER (PARTITION BY player_id ORDER BY timestamp_utc, event_id) AS gap
  FROM ledger
  WHERE balance_before IS NOT NULL
)
SELECT
  player_id,
  COUNT(*) AS readings,
  COUNT(*) FILTER (WHERE gap <> 0) AS breaks,
  COALESCE(SUM(gap) FILTER (WHERE gap > 0), 0) AS coins_unexplained_in,
  COALESCE(-SUM(gap) FILTER (WHERE gap < 0), 0) AS coins_unexplained_out,
  MIN(timestamp_utc) FILTER (WHERE gap <> 0) AS first_break_time
FROM gaps
GROUP BY player_id
