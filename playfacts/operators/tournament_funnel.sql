-- Games per tournament and how many reached a finish, a close and a claim.
WITH g AS (SELECT DISTINCT tournament_id, player_id, room_id FROM game_events
           WHERE event_name = 'tournamentJoined' AND player_id IS NOT NULL AND room_id IS NOT NULL),
f AS (SELECT DISTINCT player_id, room_id, event_name FROM game_events
      WHERE event_name IN ('tournamentFinished', 'tournamentRoomClosed', 'tournamentRewardClaimed'))
SELECT g.tournament_id, count(*) AS games,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM f WHERE f.player_id = g.player_id AND f.room_id = g.room_id AND f.event_name = 'tournamentFinished')) AS finished,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM f WHERE f.player_id = g.player_id AND f.room_id = g.room_id AND f.event_name = 'tournamentRoomClosed')) AS closed,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM f WHERE f.player_id = g.player_id AND f.room_id = g.room_id AND f.event_name = 'tournamentRewardClaimed')) AS claimed
FROM g GROUP BY g.tournament_id
