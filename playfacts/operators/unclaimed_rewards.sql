-- Won rewards never claimed, per player and room.
SELECT c.player_id, c.room_id, max(c.tournament_id) AS tournament_id, max(c.reward) AS reward,
       max(c.timestamp_utc) AS close_time
FROM game_events c
WHERE c.event_name = 'tournamentRoomClosed' AND c.reward > 0
  AND c.player_id IS NOT NULL AND c.room_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM game_events k WHERE k.event_name = 'tournamentRewardClaimed'
                    AND k.player_id = c.player_id AND k.room_id = c.room_id)
GROUP BY c.player_id, c.room_id
