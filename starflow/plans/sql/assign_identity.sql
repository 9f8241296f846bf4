-- uses: play_facts
SELECT
    row_number() OVER (
        ORDER BY start_time, user_id, level, song_id, artist_id, session_id,
            location NULLS FIRST, user_agent NULLS FIRST
    ) - 1 AS songplay_id,
    *
FROM play_facts
