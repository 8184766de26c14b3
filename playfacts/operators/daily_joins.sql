-- Per player-day coins spent on entries.
SELECT player_id, date_utc, CAST(sum(coins_spent) AS BIGINT) AS coins_sink_tournaments
FROM game_events WHERE event_name = 'tournamentJoined' GROUP BY player_id, date_utc
