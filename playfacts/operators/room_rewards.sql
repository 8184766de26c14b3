-- Coins claimed as rewards per room.
SELECT room_id, CAST(sum(coins_claimed) AS BIGINT) AS total_coins_rewards
FROM game_events WHERE event_name = 'tournamentRewardClaimed' GROUP BY room_id
