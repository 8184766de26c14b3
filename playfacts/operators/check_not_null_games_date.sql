-- Games whose date is missing.
SELECT date_utc, player_id, tournament_id, room_id, joined_time
FROM @games_fact(game_events) WHERE date_utc IS NULL
