-- Rows dated yesterday or today relative to the run clock.
SELECT * FROM (@read_events_validated(game_events))
WHERE date_utc BETWEEN DATE '$start_date' AND DATE '$end_date'
