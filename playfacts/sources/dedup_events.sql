-- One row per event id (copies are identical rows).
SELECT DISTINCT * FROM (@read_events_validated(game_events))
