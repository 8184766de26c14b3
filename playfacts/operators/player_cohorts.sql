-- Players by the day they first appeared, and what they did on each day after it.
WITH days AS (
  SELECT player_id, date_utc, SUM(CASE WHEN event_name = 'purchase' THEN price_usd END) AS spent
  FROM game_events
  WHERE player_id IS NOT NULL AND date_utc IS NOT NULL
  GROUP BY ALL
), dated AS (
  SELECT *, MIN(date_utc) OVER (PARTITION BY player_id) AS cohort_date FROM days
), cohorts AS (
  SELECT cohort_date, COUNT(DISTINCT player_id) AS cohort_size FROM dated GROUP BY cohort_date
), by_day AS (
  SELECT cohort_date, date_utc - cohort_date AS day_number, COUNT(*) AS active_players,
    COALESCE(SUM(spent), 0) AS revenue
  FROM dated GROUP BY ALL
)
SELECT
  cohort_date, day_number, cohort_size, active_players,
  active_players / cohort_size AS retention,
  revenue,
  SUM(revenue) OVER upto AS cumulative_revenue,
  SUM(revenue) OVER upto / cohort_size AS revenue_per_player
FROM by_day JOIN cohorts USING (cohort_date)
WINDOW upto AS (PARTITION BY cohort_date ORDER BY day_number)
