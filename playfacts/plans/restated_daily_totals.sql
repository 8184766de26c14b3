-- Daily totals of the log as delivered and of the cleaned one.
WITH cleaned AS (
  SELECT DISTINCT ON (event_id) CAST(timestamp_utc AS DATE) AS d, LOWER(REGEXP_REPLACE(event_name, '[\s_]+', '', 'g')) AS name, price_usd, coins_spent, coins_claimed
  FROM game_events
), both_logs AS (
  SELECT date_utc AS d, event_name = 'purchase' AS p, event_name = 'tournamentJoined' AS j, event_name = 'tournamentRewardClaimed' AS c,
    price_usd, coins_spent, coins_claimed, TRUE AS reported
  FROM game_events
  UNION ALL
  SELECT d, name = 'purchase', name = 'tournamentjoined', name = 'tournamentrewardclaimed', price_usd, coins_spent, coins_claimed, FALSE FROM cleaned
)
SELECT d AS date_utc,
  COALESCE(SUM(price_usd) FILTER (WHERE reported AND p), 0) AS revenue_reported,
  COALESCE(SUM(price_usd) FILTER (WHERE NOT reported AND p), 0) AS revenue_restated,
  COALESCE(SUM(coins_spent) FILTER (WHERE reported AND j), 0) AS coins_sink_reported,
  COALESCE(SUM(coins_spent) FILTER (WHERE NOT reported AND j), 0) AS coins_sink_restated,
  COALESCE(SUM(coins_claimed) FILTER (WHERE reported AND (p OR c)), 0) AS coins_source_reported,
  COALESCE(SUM(coins_claimed) FILTER (WHERE NOT reported AND (p OR c)), 0) AS coins_source_restated
FROM both_logs GROUP BY d
