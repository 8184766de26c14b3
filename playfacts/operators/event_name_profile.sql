-- Rows and players per exact event name, with its canonical known name.
SELECT event_name, count(*) AS n_rows, count(DISTINCT player_id) AS players,
       CASE lower(regexp_replace(event_name, '[\s_]+', '', 'g'))
         WHEN 'tournamentjoined' THEN 'tournamentJoined'
         WHEN 'tournamentfinished' THEN 'tournamentFinished'
         WHEN 'tournamentroomclosed' THEN 'tournamentRoomClosed'
         WHEN 'tournamentrewardclaimed' THEN 'tournamentRewardClaimed'
         WHEN 'purchase' THEN 'purchase'
       END AS canonical_name,
       event_name IN ('tournamentJoined', 'tournamentFinished', 'tournamentRoomClosed',
                      'tournamentRewardClaimed', 'purchase') AS is_exact
FROM game_events GROUP BY event_name
