-- Daily coin economy and revenue.
WITH d AS (
  SELECT date_utc,
         count(DISTINCT player_id) AS active_players,
         count(DISTINCT CASE WHEN event_name = 'purchase' THEN player_id END) AS paying_players,
         coalesce(sum(CASE WHEN event_name = 'tournamentJoined' THEN coins_spent END), 0) AS sink,
         coalesce(sum(CASE WHEN event_name = 'tournamentRewardClaimed' THEN coins_claimed END), 0) AS src_t,
         coalesce(sum(CASE WHEN event_name = 'purchase' THEN coins_claimed END), 0) AS src_p,
         coalesce(sum(CASE WHEN event_name = 'purchase' THEN price_usd END), 0) AS revenue
  FROM game_events GROUP BY date_utc)
SELECT date_utc, active_players, paying_players,
       CAST(sink AS BIGINT) AS coins_sink_tournaments, CAST(src_t AS BIGINT) AS coins_source_tournaments,
       CAST(src_p AS BIGINT) AS coins_source_purchases, CAST(src_t + src_p - sink AS BIGINT) AS net_coins,
       CAST(revenue AS DECIMAL(22, 2)) AS revenue
FROM d
