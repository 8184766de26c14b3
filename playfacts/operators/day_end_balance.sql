-- Balance before each player-day's last event (NULL kept).
SELECT player_id, date_utc,
       last(balance_before ORDER BY timestamp_utc, event_id) AS balance_day_end
FROM game_events GROUP BY player_id, date_utc
