-- Times of each game's join and latest finish, close and claim (any date).
SELECT date_utc, player_id, tournament_id, room_id, joined_time, submit_time,
       room_close_time, claim_time, did_claim_reward
FROM @games_fact(game_events)
