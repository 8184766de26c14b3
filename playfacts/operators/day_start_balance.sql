-- Balance before each player-day's first event (NULL kept).
SELECT player_id, date_utc,
       first(balance_before ORDER BY timestamp_utc, event_id) AS balance_day_start
FROM game_events GROUP BY player_id, date_utc
