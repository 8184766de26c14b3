-- Per player-day rooms claimed and coins won.
SELECT player_id, date_utc, count(DISTINCT room_id) AS matches_claimed,
       CAST(sum(coins_claimed) AS BIGINT) AS coins_source_tournaments
FROM game_events WHERE event_name = 'tournamentRewardClaimed' GROUP BY player_id, date_utc
