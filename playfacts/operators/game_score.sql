-- Score of each game: finish, else close, else claim, over all choices.
SELECT date_utc, player_id, tournament_id, room_id, score FROM @games_fact(game_events)
