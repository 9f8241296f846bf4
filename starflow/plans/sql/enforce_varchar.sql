-- uses: raw_cells
WITH records AS (
    SELECT source, map_from_entries(list((column_name, cell))) AS v, count(reason) > 0 AS too_long
    FROM raw_cells
    GROUP BY source, file_path, line_no
    HAVING count(nullif(reason, 'too_long')) = 0
), all_events AS (
    SELECT artist, song, page, ts, userid, firstname, lastname, gender, level, sessionid, location, useragent,
        list_max([strlen(text) FOR text IN
            [artist, auth, firstname, gender, lastname, level, location, method, page, song, useragent]
        ]) > 256 AS too_long
    FROM staging_events
    UNION ALL
    SELECT v['artist'], v['song'], v['page'], v['ts']::BIGINT, v['userid']::BIGINT, v['firstname'], v['lastname'],
        v['gender'], v['level'], v['sessionid']::BIGINT, v['location'], v['useragent'], too_long
    FROM records WHERE source = 'log'
), all_songs AS (
    SELECT song_id, title, artist_id, year, duration, artist_name, artist_location, artist_latitude, artist_longitude,
        list_max([strlen(text) FOR text IN [song_id, title, artist_id, artist_name, artist_location]]) > 256 AS too_long
    FROM staging_songs
    UNION ALL
    SELECT v['song_id'], v['title'], v['artist_id'], v['year']::INTEGER, trunc(v['duration']::DECIMAL(38, 18)),
        v['artist_name'], v['artist_location'], trunc(v['artist_latitude']::DECIMAL(38, 18)),
        trunc(v['artist_longitude']::DECIMAL(38, 18)), too_long
    FROM records WHERE source = 'song'
), star_texts AS (
    SELECT 'songplays' AS table_name, [level, song_id, artist_id, location, useragent] AS texts
    FROM all_events JOIN all_songs ON artist = artist_name AND song = title
    WHERE page = 'NextSong' AND userid IS NOT NULL AND level IS NOT NULL AND artist_id IS NOT NULL
    GROUP BY ts // 1000, userid, level, song_id, artist_id, sessionid, location, useragent
    UNION ALL
    SELECT 'users', [firstname, lastname, gender, level] FROM all_events WHERE page = 'NextSong' AND userid IS NOT NULL
    GROUP BY userid, firstname, lastname, gender, level
    UNION ALL SELECT 'songs', [song_id, title, artist_id] FROM all_songs
    GROUP BY song_id, title, artist_id, year, duration
    UNION ALL
    SELECT 'artists', [artist_id, artist_name, artist_location] FROM all_songs WHERE artist_id IS NOT NULL
    GROUP BY artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    UNION ALL SELECT 'time', [''] FROM all_events WHERE page = 'NextSong' GROUP BY ts // 1000
), offered AS (
    SELECT table_name AS name, list_max([strlen(text) FOR text IN texts]) > 256 AS too_long FROM star_texts
    UNION ALL SELECT 'staging_events', too_long FROM all_events
    UNION ALL SELECT 'staging_songs', too_long FROM all_songs
), trials AS (
    SELECT table_name, unnest(['strict', 'quarantine']) AS mode, count(name) AS offered_rows,
        count(*) FILTER (too_long) AS violating_rows
    FROM unnest(['staging_events', 'staging_songs', 'songplays', 'users', 'songs', 'artists', 'time'])
        AS names(table_name)
    LEFT JOIN offered ON name = table_name
    GROUP BY table_name
)
SELECT *, if(mode = 'strict' AND violating_rows > 0, 'refused', 'stored') AS status,
    if(status = 'refused', 0, offered_rows - violating_rows) AS stored_rows
FROM trials
