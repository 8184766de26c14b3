-- Typed events from the good lines of uploaded CSV exports.
WITH l AS (
  SELECT upload_id, line_no, file_name,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS c
  FROM event_upload_lines),
k AS (
  SELECT upload_id, line_no, file_name,
         list_transform(regexp_extract_all(',' || c, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: trim(CASE WHEN length(x) >= 2 AND regexp_full_match(x, '".*"')
                                       THEN replace(x[2:-2], '""', '"') ELSE x END)) AS f
  FROM l WHERE trim(c) <> ''
    AND c <> 'timestamp_utc,date_utc,event_name,player_id,balance_before,tournament_id,room_id,entry_fee,coins_spent,players_capacity,play_duration,score,position,reward,coins_claimed,price_usd'),
v AS (
  SELECT upload_id, line_no, file_name, nullif(f[1], '') AS timestamp_utc, nullif(f[2], '') AS date_utc, nullif(f[3], '') AS event_name, nullif(f[4], '') AS player_id, nullif(f[5], '') AS balance_before, nullif(f[6], '') AS tournament_id, nullif(f[7], '') AS room_id, nullif(f[8], '') AS entry_fee, nullif(f[9], '') AS coins_spent, nullif(f[10], '') AS players_capacity, nullif(f[11], '') AS play_duration, nullif(f[12], '') AS score, nullif(f[13], '') AS position, nullif(f[14], '') AS reward, nullif(f[15], '') AS coins_claimed, nullif(f[16], '') AS price_usd
  FROM k WHERE len(f) = 16),
t AS (
  SELECT upload_id, line_no, file_name,
    CASE WHEN regexp_full_match(timestamp_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
         THEN replace(replace(timestamp_utc, 'T', ' '), 'Z', '')
         WHEN regexp_full_match(timestamp_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN timestamp_utc END AS ts_text,
    timestamp_utc AS ts_raw,
    CASE WHEN regexp_full_match(date_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_utc AS DATE) END AS d,
    date_utc AS d_raw, event_name,
    CASE WHEN regexp_full_match(player_id, '-?[0-9]+') THEN TRY_CAST(player_id AS BIGINT) END AS player_id, player_id AS player_id_raw,
    CASE WHEN regexp_full_match(balance_before, '-?[0-9]+') THEN TRY_CAST(balance_before AS BIGINT) END AS balance_before, balance_before AS balance_before_raw,
    CASE WHEN regexp_full_match(tournament_id, '-?[0-9]+') THEN TRY_CAST(tournament_id AS BIGINT) END AS tournament_id, tournament_id AS tournament_id_raw,
    CASE WHEN regexp_full_match(room_id, '-?[0-9]+') THEN TRY_CAST(room_id AS BIGINT) END AS room_id, room_id AS room_id_raw,
    CASE WHEN regexp_full_match(entry_fee, '-?[0-9]+') THEN TRY_CAST(entry_fee AS BIGINT) END AS entry_fee, entry_fee AS entry_fee_raw,
    CASE WHEN regexp_full_match(coins_spent, '-?[0-9]+') THEN TRY_CAST(coins_spent AS BIGINT) END AS coins_spent, coins_spent AS coins_spent_raw,
    CASE WHEN regexp_full_match(players_capacity, '-?[0-9]+') THEN TRY_CAST(players_capacity AS BIGINT) END AS players_capacity, players_capacity AS players_capacity_raw,
    CASE WHEN regexp_full_match(play_duration, '-?[0-9]+') THEN TRY_CAST(play_duration AS BIGINT) END AS play_duration, play_duration AS play_duration_raw,
    CASE WHEN regexp_full_match(score, '-?[0-9]+') THEN TRY_CAST(score AS BIGINT) END AS score, score AS score_raw,
    CASE WHEN regexp_full_match(position, '-?[0-9]+') THEN TRY_CAST(position AS BIGINT) END AS position, position AS position_raw,
    CASE WHEN regexp_full_match(reward, '-?[0-9]+') THEN TRY_CAST(reward AS BIGINT) END AS reward, reward AS reward_raw,
    CASE WHEN regexp_full_match(coins_claimed, '-?[0-9]+') THEN TRY_CAST(coins_claimed AS BIGINT) END AS coins_claimed, coins_claimed AS coins_claimed_raw,
    CASE WHEN regexp_full_match(price_usd, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(price_usd AS DECIMAL(12, 2)) END AS price_usd,
    price_usd AS price_usd_raw
  FROM v),
p AS (
  SELECT *, CASE WHEN ts_text IS NOT NULL AND CAST(substr(ts_text, 18, 2) AS INT) < 60
                 THEN TRY_CAST(ts_text AS TIMESTAMP) END AS ts FROM t)
SELECT upload_id, line_no, file_name, ts AS timestamp_utc, d AS date_utc, event_name, player_id, balance_before, tournament_id, room_id, entry_fee, coins_spent, players_capacity, play_duration, score, position, reward, coins_claimed, price_usd
FROM p
WHERE (ts_raw IS NULL OR ts IS NOT NULL)
  AND (d_raw IS NULL OR d IS NOT NULL)
  AND (player_id_raw IS NULL OR player_id IS NOT NULL)
  AND (balance_before_raw IS NULL OR balance_before IS NOT NULL)
  AND (tournament_id_raw IS NULL OR tournament_id IS NOT NULL)
  AND (room_id_raw IS NULL OR room_id IS NOT NULL)
  AND (entry_fee_raw IS NULL OR entry_fee IS NOT NULL)
  AND (coins_spent_raw IS NULL OR coins_spent IS NOT NULL)
  AND (players_capacity_raw IS NULL OR players_capacity IS NOT NULL)
  AND (play_duration_raw IS NULL OR play_duration IS NOT NULL)
  AND (score_raw IS NULL OR score IS NOT NULL)
  AND (position_raw IS NULL OR position IS NOT NULL)
  AND (reward_raw IS NULL OR reward IS NOT NULL)
  AND (coins_claimed_raw IS NULL OR coins_claimed IS NOT NULL)
  AND (price_usd_raw IS NULL OR price_usd IS NOT NULL)
