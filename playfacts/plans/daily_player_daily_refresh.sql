-- Nightly refresh: yesterday's and today's player-days rebuilt from the rows
-- arrived by the run; a day with no new rows keeps its stored rows.
WITH s_prev AS (SELECT * FROM game_events WHERE ingested_at <= TIMESTAMP '$previous'),
cur AS (SELECT * FROM game_events WHERE ingested_at <= TIMESTAMP '$as_of'
          AND date_utc BETWEEN DATE '$start_date' AND DATE '$end_date'),
before AS @daily_player_fact(s_prev),
after AS @daily_player_fact(cur)
SELECT * FROM after
UNION ALL
SELECT * FROM before b WHERE NOT EXISTS (SELECT 1 FROM after a WHERE a.date_utc IS NOT DISTINCT FROM b.date_utc)
