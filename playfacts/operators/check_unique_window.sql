-- The same player joining the same room more than once a day, within the range.
SELECT date_utc, player_id, room_id, count(*) AS cnt
FROM game_events
WHERE event_name = 'tournamentJoined' AND date_utc BETWEEN DATE '$start_date' AND DATE '$end_date'
GROUP BY date_utc, player_id, room_id HAVING count(*) > 1
