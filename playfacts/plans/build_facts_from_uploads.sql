-- Player-day fact over the event log and the last upload of each exported file together.
WITH latest AS (
  SELECT * FROM event_upload_lines
  WHERE (file_name, upload_id) IN (SELECT (file_name, MAX(upload_id)) FROM event_upload_lines GROUP BY file_name)
), good AS (
  SELECT * FROM @ingest_event_csv(latest)
  WHERE (file_name, upload_id) IN (SELECT (file_name, upload_id) FROM latest)
), combined AS (
  SELECT event_id, timestamp_utc, date_utc, event_name, player_id, balance_before, tournament_id, room_id, entry_fee,
    coins_spent, players_capacity, play_duration, score, position, reward, coins_claimed, price_usd
  FROM game_events
  UNION ALL
  SELECT (SELECT MAX(event_id) FROM game_events) + ROW_NUMBER() OVER (ORDER BY file_name, line_no),
    timestamp_utc, date_utc, event_name, player_id, balance_before, tournament_id, room_id, entry_fee,
    coins_spent, players_capacity, play_duration, score, position, reward, coins_claimed, price_usd
  FROM good
)
SELECT * FROM @daily_player_fact(combined)
