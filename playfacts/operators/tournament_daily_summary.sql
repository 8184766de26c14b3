-- Per tournament and day with a join or a claim.
SELECT tournament_id, date_utc,
       count(DISTINCT CASE WHEN event_name = 'tournamentJoined' THEN room_id END) AS rooms,
       count(CASE WHEN event_name = 'tournamentJoined' THEN 1 END) AS entries,
       count(DISTINCT CASE WHEN event_name = 'tournamentJoined' THEN player_id END) AS players,
       CAST(coalesce(sum(CASE WHEN event_name = 'tournamentJoined' THEN coins_spent END), 0) AS BIGINT) AS coins_sink,
       CAST(coalesce(sum(CASE WHEN event_name = 'tournamentRewardClaimed' THEN coins_claimed END), 0) AS BIGINT) AS coins_rewards
FROM game_events WHERE event_name IN ('tournamentJoined', 'tournamentRewardClaimed')
GROUP BY tournament_id, date_utc
