-- Violations of the six declared checks in the tables that the scheduled runs left behind.
WITH g AS @games_schedule_replay_as_written(game_events),
r AS @rooms_schedule_replay_as_written(game_events),
p AS @daily_player_schedule_replay(game_events),
last_run AS (
  SELECT selector, CAST(MAX(started_at) AS DATE) AS day FROM refresh_runs WHERE status = 'success' GROUP BY selector
), p_range AS (
  SELECT p.* FROM p, last_run WHERE selector = 'daily' AND date_utc BETWEEN day - 1 AND day
), g_range AS (
  SELECT g.* FROM g, last_run WHERE selector = 'hourly' AND date_utc BETWEEN day - 1 AND day
)
SELECT 'player_days_date_not_null' AS check_name, 'player_days' AS table_name,
  (SELECT COUNT(*) FROM p WHERE date_utc IS NULL) AS violations
UNION ALL SELECT 'player_days_key_unique', 'player_days',
  (SELECT COUNT(*) FROM (SELECT 1 FROM p_range GROUP BY date_utc, player_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'games_date_not_null', 'games', (SELECT COUNT(*) FROM g WHERE date_utc IS NULL)
UNION ALL SELECT 'games_key_unique', 'games',
  (SELECT COUNT(*) FROM (SELECT 1 FROM g_range GROUP BY date_utc, player_id, room_id, tournament_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'rooms_id_not_null', 'rooms', (SELECT COUNT(*) FROM r WHERE room_id IS NULL)
UNION ALL SELECT 'rooms_id_unique', 'rooms',
  (SELECT COUNT(*) FROM (SELECT 1 FROM r GROUP BY room_id HAVING COUNT(*) > 1))
