-- Sessions of each player: runs of rows at most 30 minutes apart, closes left out.
WITH ordered AS (
  SELECT *, LAG(timestamp_utc) OVER (PARTITION BY player_id ORDER BY timestamp_utc, event_id) AS before
  FROM game_events
  WHERE player_id IS NOT NULL AND event_name <> 'tournamentRoomClosed'
), numbered AS (
  SELECT *, SUM(CASE WHEN timestamp_utc - before <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
    OVER (PARTITION BY player_id ORDER BY timestamp_utc, event_id ROWS UNBOUNDED PRECEDING) AS session
  FROM ordered
)
SELECT
  player_id,
  MIN(timestamp_utc) AS session_start,
  MAX(timestamp_utc) AS session_end,
  (EPOCH_US(MAX(timestamp_utc)) - EPOCH_US(MIN(timestamp_utc))) // 1000000 AS duration_seconds,
  COUNT(*) AS events,
  COUNT(DISTINCT room_id) FILTER (WHERE event_name = 'tournamentJoined') AS rooms_joined,
  COALESCE(SUM(coins_spent) FILTER (WHERE event_name = 'tournamentJoined'), 0) AS coins_spent,
  COALESCE(SUM(coins_claimed) FILTER (WHERE event_name IN ('tournamentRewardClaimed', 'purchase')), 0) AS coins_gained,
  COALESCE(SUM(price_usd) FILTER (WHERE event_name = 'purchase'), 0) AS revenue
FROM numbered
GROUP BY player_id, session
