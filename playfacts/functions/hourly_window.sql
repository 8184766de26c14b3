-- The daily range, cut to the two hours ending at the top of the run's hour.
SELECT * FROM (@read_events_validated(game_events))
WHERE date_utc BETWEEN DATE '$start_date' AND DATE '$end_date'
  AND timestamp_utc BETWEEN TIMESTAMP '$start_time' AND TIMESTAMP '$end_time'
