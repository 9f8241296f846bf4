-- uses: play_facts
-- open: songplay_id
SELECT * FROM play_facts
ORDER BY start_time DESC, user_id, level, song_id, artist_id, session_id, location NULLS FIRST, user_agent NULLS FIRST
LIMIT 5
