-- Per player-day statistics over finishes and closes.
SELECT player_id, date_utc, count(DISTINCT room_id) AS matches_played,
       CAST(sum(play_duration) AS BIGINT) AS total_matches_duration,
       count(DISTINCT CASE WHEN position = 0 THEN room_id END) AS matches_won_reward,
       max(score) AS max_score, avg(score) AS avg_score,
       min(position) AS max_position, avg(position) AS avg_position
FROM game_events WHERE event_name IN ('tournamentFinished', 'tournamentRoomClosed')
GROUP BY player_id, date_utc
