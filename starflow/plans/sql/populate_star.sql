-- uses: play_facts, build_users, build_songs, build_artists, build_time
SELECT
    'songplays' AS table_name, count(*) AS row_count, count(*) AS distinct_keys,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM matched_plays)) - count(*) AS quarantined_rows
FROM play_facts
UNION ALL SELECT 'users', count(user_id), count(DISTINCT user_id), count(*) - count(user_id) FROM offered_users
UNION ALL SELECT 'songs', count(*), count(DISTINCT song_id), 0 FROM build_songs
UNION ALL
SELECT 'artists', count(artist_id), count(DISTINCT artist_id), count(*) - count(artist_id) FROM offered_artists
UNION ALL SELECT 'time', count(*), count(DISTINCT start_time), 0 FROM build_time
