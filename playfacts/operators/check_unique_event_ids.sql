-- Event ids occurring in more than one row.
SELECT event_id, count(*) AS cnt FROM game_events GROUP BY event_id HAVING count(*) > 1
