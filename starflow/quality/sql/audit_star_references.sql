-- uses: play_facts, build_users, build_songs, build_artists, build_time
WITH listed AS (
    SELECT 'users' AS dimension, user_id::VARCHAR AS key FROM build_users
    UNION ALL SELECT 'songs', song_id FROM build_songs
    UNION ALL SELECT 'artists', artist_id FROM build_artists
    UNION ALL SELECT 'time', start_time::VARCHAR FROM build_time
), carried AS (
    SELECT
        unnest(['users', 'songs', 'artists', 'time']) AS dimension,
        unnest([user_id::VARCHAR, song_id, artist_id, start_time::VARCHAR]) AS key
    FROM play_facts
), used AS (
    SELECT *, (SELECT count(*) FROM listed l WHERE l.dimension = c.dimension AND l.key = c.key) AS matches
    FROM carried c
)
SELECT
    name AS dimension,
    (SELECT count(*) FROM listed WHERE dimension = name) AS dimension_rows,
    (SELECT count(DISTINCT key) FROM listed WHERE dimension = name) AS distinct_keys,
    (
        SELECT count(DISTINCT key) FROM listed ANTI JOIN used USING (dimension, key) WHERE dimension = name
    ) AS unused_keys,
    (SELECT count(*) FROM used WHERE dimension = name) AS facts,
    (SELECT count(*) FROM used WHERE dimension = name AND matches = 0) AS orphan_facts,
    (SELECT count(*) FROM used WHERE dimension = name AND matches > 1) AS multiplied_facts,
    (SELECT coalesce(sum(matches), 0)::BIGINT FROM used WHERE dimension = name) AS joined_rows
FROM unnest(['users', 'songs', 'artists', 'time']) AS dimensions(name)
