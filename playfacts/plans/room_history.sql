-- Each room's row at every run at which something new was known of it; equal neighbours are one version.
WITH runs AS (
  SELECT DISTINCT started_at AS t FROM refresh_runs WHERE selector = 'hourly' AND status = 'success'
), known AS (
  SELECT e.*, (SELECT MIN(t) FROM runs WHERE t >= e.ingested_at) AS known_at FROM game_events e
), states AS (
  SELECT k.room_id, k.known_at,
    MAX(e.tournament_id) FILTER (WHERE j) AS tournament_id, MAX(e.players_capacity) FILTER (WHERE j) AS players_capacity,
    MAX(e.entry_fee) FILTER (WHERE j) AS entry_fee, MIN(e.timestamp_utc) FILTER (WHERE j) AS room_open_time,
    MAX(e.timestamp_utc) FILTER (WHERE real AND e.event_name = 'tournamentRoomClosed') AS room_closing_time,
    COUNT(DISTINCT e.player_id) FILTER (WHERE real AND j) AS actual_players,
    COALESCE(SUM(e.coins_spent) FILTER (WHERE real AND j), 0) AS total_coins_sink,
    COALESCE(SUM(e.coins_claimed) FILTER (WHERE real AND e.event_name = 'tournamentRewardClaimed'), 0) AS total_coins_rewards,
    COALESCE(AVG(e.play_duration) FILTER (WHERE real AND e.event_name = 'tournamentFinished'), 0) AS avg_play_duration,
    DATE_SUB('second', MIN(e.timestamp_utc) FILTER (WHERE j), room_closing_time) / 60.0 AS room_open_duration,
    CASE WHEN room_closing_time IS NULL THEN 0 ELSE 1 END AS is_closed,
    CASE WHEN actual_players >= MIN(e.players_capacity) FILTER (WHERE j AND real) THEN 1 ELSE 0 END AS is_full
  FROM (SELECT DISTINCT room_id, known_at FROM known WHERE known_at IS NOT NULL) k
  JOIN (SELECT *, event_name = 'tournamentJoined' AS j, room_id IS NOT NULL AS real FROM known) e
    ON e.room_id IS NOT DISTINCT FROM k.room_id AND e.known_at <= k.known_at
  GROUP BY k.room_id, k.known_at HAVING COUNT(*) FILTER (WHERE j) > 0
), versions AS (
  SELECT *, LAG(s) OVER (PARTITION BY room_id ORDER BY known_at) AS previous
  FROM (SELECT *, MD5(ROW(tournament_id, players_capacity, entry_fee, room_open_time, room_closing_time,
    actual_players, total_coins_sink, total_coins_rewards, avg_play_duration, room_open_duration, is_closed, is_full)::VARCHAR) AS s FROM states)
)
SELECT * EXCLUDE (known_at), known_at AS valid_from, LEAD(known_at) OVER (PARTITION BY room_id ORDER BY known_at) AS valid_to
FROM versions WHERE s IS DISTINCT FROM previous
