-- Per tournament rollup of the room table.
SELECT tournament_id, count(*) AS rooms,
       count(*) FILTER (WHERE is_closed = 1) AS closed_rooms,
       count(*) FILTER (WHERE is_full = 1) AS full_rooms,
       avg(room_open_duration) AS mean_open_minutes,
       CAST(sum(total_coins_sink) AS BIGINT) AS coins_sink,
       CAST(sum(total_coins_rewards) AS BIGINT) AS coins_rewards,
       CAST(sum(total_coins_sink) - sum(total_coins_rewards) AS BIGINT) AS house_margin
FROM @rooms_fact(game_events) GROUP BY tournament_id
