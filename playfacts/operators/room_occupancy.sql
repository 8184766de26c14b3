-- Distinct joiners of each non-null room over all its joins.
SELECT room_id, count(DISTINCT player_id) AS actual_players_in_room
FROM game_events WHERE event_name = 'tournamentJoined' AND room_id IS NOT NULL GROUP BY room_id
