-- Per player: active span, games entered, purchases, revenue and net coins.
SELECT player_id, min(date_utc) AS first_day, max(date_utc) AS last_day,
       count(DISTINCT date_utc) AS active_days,
       count(*) FILTER (WHERE event_name = 'tournamentJoined') AS entries,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       CAST(coalesce(sum(price_usd) FILTER (WHERE event_name = 'purchase'), 0) AS DECIMAL(22, 2)) AS revenue,
       CAST(coalesce(sum(coins_claimed) FILTER (WHERE event_name IN ('tournamentRewardClaimed', 'purchase')), 0)
          - coalesce(sum(coins_spent) FILTER (WHERE event_name = 'tournamentJoined'), 0) AS BIGINT) AS net_coins
FROM game_events WHERE player_id IS NOT NULL GROUP BY player_id
