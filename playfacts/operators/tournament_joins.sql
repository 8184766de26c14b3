-- Join events with balance, fee, coins spent and capacity.
SELECT timestamp_utc, date_utc, player_id, balance_before, tournament_id, room_id,
       entry_fee, coins_spent, players_capacity
FROM game_events WHERE event_name = 'tournamentJoined'
