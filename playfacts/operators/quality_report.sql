-- Violation counts of the six declared checks.
WITH g AS @games_fact(game_events),
r AS @rooms_fact(game_events),
p AS @daily_player_fact(game_events)
SELECT 'player_days_date_not_null' AS check_name, 'player_days' AS table_name,
       (SELECT count(*) FROM p WHERE date_utc IS NULL) AS violations
UNION ALL
SELECT 'player_days_key_unique', 'player_days',
       (SELECT count(*) FROM (SELECT date_utc, player_id FROM p
          WHERE date_utc BETWEEN DATE '$start_date' AND DATE '$end_date'
          GROUP BY ALL HAVING count(*) > 1))
UNION ALL
SELECT 'games_date_not_null', 'games', (SELECT count(*) FROM g WHERE date_utc IS NULL)
UNION ALL
SELECT 'games_key_unique', 'games',
       (SELECT count(*) FROM (SELECT date_utc, player_id, room_id, tournament_id FROM g
          WHERE date_utc BETWEEN DATE '$start_date' AND DATE '$end_date'
          GROUP BY ALL HAVING count(*) > 1))
UNION ALL
SELECT 'rooms_id_not_null', 'rooms', (SELECT count(*) FROM r WHERE room_id IS NULL)
UNION ALL
SELECT 'rooms_id_unique', 'rooms',
       (SELECT count(*) FROM (SELECT room_id FROM r GROUP BY room_id HAVING count(*) > 1))
