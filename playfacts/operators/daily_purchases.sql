-- Per player-day coins bought and revenue.
SELECT player_id, date_utc, CAST(sum(coins_claimed) AS BIGINT) AS coins_source_purchases,
       CAST(sum(price_usd) AS DECIMAL(22, 2)) AS revenue
FROM game_events WHERE event_name = 'purchase' GROUP BY player_id, date_utc
