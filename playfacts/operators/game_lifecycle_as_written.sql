-- Game lifecycle with follow-ups bound to the join's date.
SELECT date_utc, player_id, tournament_id, room_id, joined_time, submit_time,
       room_close_time, claim_time, did_claim_reward
FROM @games_fact_as_written(game_events)
