-- Player-day fact with its eight sums multiplied by the square of the day's number of events.
WITH squares AS (
  SELECT player_id, date_utc, CAST(count(*) * count(*) AS HUGEINT) AS n2 FROM game_events GROUP BY player_id, date_utc)
SELECT fact.* REPLACE (
  CAST(matches_played * n2 AS DECIMAL(38, 0)) AS matches_played,
  CAST(total_matches_duration * n2 AS DECIMAL(38, 0)) AS total_matches_duration,
  CAST(matches_won_reward * n2 AS DECIMAL(38, 0)) AS matches_won_reward,
  CAST(matches_claimed * n2 AS DECIMAL(38, 0)) AS matches_claimed,
  CAST(coins_sink_tournaments * n2 AS DECIMAL(38, 0)) AS coins_sink_tournaments,
  CAST(coins_source_tournaments * n2 AS DECIMAL(38, 0)) AS coins_source_tournaments,
  CAST(revenue * CAST(n2 AS DECIMAL(16, 0)) AS DECIMAL(22, 2)) AS revenue,
  CAST(coins_source_purchases * n2 AS DECIMAL(38, 0)) AS coins_source_purchases)
FROM @daily_player_fact(game_events) fact
JOIN squares ON fact.player_id IS NOT DISTINCT FROM squares.player_id AND fact.date_utc IS NOT DISTINCT FROM squares.date_utc
