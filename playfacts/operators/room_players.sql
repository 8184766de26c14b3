-- Distinct joiners and coins spent per room.
SELECT room_id, count(DISTINCT player_id) AS actual_players,
       CAST(sum(coins_spent) AS BIGINT) AS total_coins_sink
FROM game_events WHERE event_name = 'tournamentJoined' GROUP BY room_id
