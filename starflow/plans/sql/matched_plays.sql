-- Every pair of a staged play and a staged song of its names, repeats included.
-- uses: staged_plays
SELECT
    epoch_ms(ts // 1000 * 1000) AS start_time, userid AS user_id, level, song_id, artist_id,
    sessionid AS session_id, location, useragent AS user_agent
FROM staged_plays JOIN staging_songs ON artist = artist_name AND song = title
