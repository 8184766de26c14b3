-- Reward claim events with the coins claimed.
SELECT timestamp_utc, date_utc, player_id, tournament_id, room_id, score, position, reward,
       coins_claimed
FROM game_events WHERE event_name = 'tournamentRewardClaimed'
