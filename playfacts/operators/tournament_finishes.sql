-- Finish events with play duration and score.
SELECT timestamp_utc, date_utc, player_id, tournament_id, room_id, play_duration, score
FROM game_events WHERE event_name = 'tournamentFinished'
