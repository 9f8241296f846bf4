-- uses: filled_sizes, populate_star, play_facts, build_users
WITH closed AS (
    SELECT userid FROM staging_events WHERE page = 'CloseAccount' AND userid IS NOT NULL
), remaining AS (
    SELECT * FROM staging_events ANTI JOIN closed USING (userid)
), sizes AS (
    SELECT 'staging_events' AS table_name, count(*) AS rows_after, count(DISTINCT sessionid) AS distinct_keys
    FROM remaining
    UNION ALL SELECT 'staging_songs', count(*), count(DISTINCT song_id) FROM staging_songs
    UNION ALL SELECT 'songplays', count(*), count(*) FROM play_facts ANTI JOIN closed ON user_id = userid
    UNION ALL SELECT 'users', count(*), count(DISTINCT user_id) FROM build_users ANTI JOIN closed ON user_id = userid
    UNION ALL SELECT table_name, row_count, distinct_keys FROM populate_star WHERE table_name IN ('songs', 'artists')
    UNION ALL SELECT 'time', count(DISTINCT ts // 1000), count(DISTINCT ts // 1000)
    FROM remaining WHERE page = 'NextSong'
)
SELECT table_name, rows_before, rows_after, distinct_keys FROM filled_sizes JOIN sizes USING (table_name)
