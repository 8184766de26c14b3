-- Distinct joiners per room and date, counting only joins inside the run
-- clock's two-hour range.
SELECT room_id, date_utc,
       count(DISTINCT CASE WHEN timestamp_utc BETWEEN TIMESTAMP '$start_time' AND TIMESTAMP '$end_time'
                           THEN player_id END) AS actual_players_in_room
FROM game_events
WHERE event_name = 'tournamentJoined' AND room_id IS NOT NULL AND date_utc IS NOT NULL
GROUP BY room_id, date_utc
