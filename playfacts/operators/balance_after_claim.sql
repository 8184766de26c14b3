-- Balance after the claim of each game that has one.
SELECT date_utc, player_id, tournament_id, room_id, balance_after_claim
FROM @games_fact(game_events)
