-- The whole log, unchanged, in schema column order.
SELECT event_id, timestamp_utc, date_utc, event_name, player_id, balance_before, tournament_id,
       room_id, entry_fee, coins_spent, players_capacity, play_duration, score, position, reward,
       coins_claimed, price_usd, ingested_at
FROM game_events
