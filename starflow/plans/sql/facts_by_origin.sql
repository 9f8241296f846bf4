-- The facts of all plays and songs, and whether each of the two was staged or delivered.
-- uses: load_log_events, load_song_files
WITH all_events AS (
    SELECT *, 'staged' AS play_origin FROM staging_events UNION ALL SELECT *, 'delivered' FROM load_log_events
), all_songs AS (
    SELECT *, 'staged' AS song_origin FROM staging_songs UNION ALL SELECT *, 'delivered' FROM load_song_files
)
SELECT
    play_origin, song_origin, artist_name, title,
    struct_pack(
        start_time := epoch_ms(ts // 1000 * 1000), user_id := userid, level, song_id, artist_id,
        session_id := sessionid, location, user_agent := useragent
    ) AS fact
FROM all_events JOIN all_songs ON artist = artist_name AND song = title
WHERE page = 'NextSong' AND userid IS NOT NULL AND level IS NOT NULL AND artist_id IS NOT NULL
