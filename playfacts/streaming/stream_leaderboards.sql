-- The ten first places of each tournament and day, by best score and the time it was reached.
WITH best AS (
  SELECT tournament_id, date_utc, player_id, MAX(score) AS best_score, ARG_MIN(timestamp_utc, (-score, timestamp_utc)) AS reached_at
  FROM game_events
  WHERE event_name = 'tournamentFinished' AND score IS NOT NULL AND player_id IS NOT NULL AND tournament_id IS NOT NULL AND date_utc IS NOT NULL
  GROUP BY ALL
)
SELECT tournament_id, date_utc, player_id, RANK() OVER (PARTITION BY tournament_id, date_utc ORDER BY best_score DESC, reached_at) AS place, best_score, reached_at
FROM best QUALIFY place <= 10
