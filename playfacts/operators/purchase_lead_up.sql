-- What led up to each purchase: each player's closes and purchases in order.
WITH rows AS (
  SELECT DISTINCT event_id, player_id, timestamp_utc AS t, event_name = 'purchase' AS bought, price_usd, balance_before, room_id, position
  FROM game_events WHERE player_id IS NOT NULL AND event_name IN ('purchase', 'tournamentRoomClosed')
), bought AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY t, event_id) AS purchase_number,
    LAG((t, event_id)) OVER (PARTITION BY player_id ORDER BY t, event_id) AS previous
  FROM rows WHERE bought
), closes AS (
  SELECT * FROM rows WHERE NOT bought
), wins AS (
  SELECT p.event_id, MAX((c.t, c.event_id)) AS win
  FROM bought p JOIN closes c ON c.player_id = p.player_id AND (c.t, c.event_id) < (p.t, p.event_id) AND c.position = 0
  GROUP BY p.event_id
)
SELECT * EXCLUDE (last_close), last_close[3] AS last_room_id
FROM (
  SELECT p.event_id, p.player_id, p.t AS purchase_time, p.price_usd, p.balance_before, p.purchase_number,
    COUNT(c.event_id) FILTER (WHERE p.previous IS NULL OR (c.t, c.event_id) > p.previous) AS matches_since_purchase,
    COUNT(c.event_id) FILTER (WHERE w.win IS NULL OR (c.t, c.event_id) > w.win) AS losing_streak,
    MAX((c.t, c.event_id, c.room_id)) FILTER (WHERE c.event_id IS NOT NULL) AS last_close,
    (EPOCH_US(p.t) - EPOCH_US(MAX(c.t))) // 1000000 AS seconds_since_close
  FROM bought p
  LEFT JOIN closes c ON c.player_id = p.player_id AND (c.t, c.event_id) < (p.t, p.event_id)
  LEFT JOIN wins w ON w.event_id = p.event_id
  GROUP BY p.event_id, p.player_id, p.t, p.price_usd, p.balance_before, p.purchase_number, p.previous, w.win
)
