-- uses: play_facts
WITH streaks AS (
    SELECT user_id, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS streak
    FROM (SELECT DISTINCT user_id, start_time::DATE AS day FROM play_facts)
)
SELECT
    user_id, count(*) AS plays, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists,
    count(DISTINCT session_id) AS sessions, min(start_time) AS first_play, max(start_time) AS last_play,
    count(DISTINCT start_time::DATE)::INTEGER AS active_days,
    (
        SELECT count(*)::INTEGER FROM streaks s WHERE s.user_id = f.user_id GROUP BY streak ORDER BY 1 DESC LIMIT 1
    ) AS longest_streak,
    (
        SELECT artist_id FROM play_facts p WHERE p.user_id = f.user_id
        GROUP BY artist_id ORDER BY count(*) DESC, artist_id LIMIT 1
    ) AS top_artist_id
FROM play_facts f
GROUP BY user_id
