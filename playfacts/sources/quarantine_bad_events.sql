-- Rows breaking a rule, with the first rule broken.
WITH t AS (
  SELECT event_id, event_name, player_id, date_utc, timestamp_utc,
         CASE
           WHEN player_id IS NULL THEN 'null_player'
           WHEN date_utc IS NULL THEN 'null_date'
           WHEN date_utc <> CAST(timestamp_utc AS DATE) THEN 'date_mismatch'
           WHEN event_name NOT IN ('tournamentJoined', 'tournamentFinished', 'tournamentRoomClosed',
                                   'tournamentRewardClaimed', 'purchase')
            AND lower(regexp_replace(event_name, '[\s_]+', '', 'g')) IN
                ('tournamentjoined', 'tournamentfinished', 'tournamentroomclosed',
                 'tournamentrewardclaimed', 'purchase') THEN 'misspelt_name'
           WHEN event_name IN ('tournamentJoined', 'tournamentFinished', 'tournamentRoomClosed',
                               'tournamentRewardClaimed') AND room_id IS NULL THEN 'null_room'
         END AS reason
  FROM game_events)
SELECT * FROM t WHERE reason IS NOT NULL
