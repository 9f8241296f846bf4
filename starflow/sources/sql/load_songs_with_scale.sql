-- uses: loadable_records
WITH exact AS (
    SELECT
        file_path, v['song_id'] AS song_id, v['artist_id'] AS artist_id,
        try_cast(v['duration'] AS DECIMAL(38, 18)) AS duration,
        try_cast(v['artist_latitude'] AS DECIMAL(38, 18)) AS artist_latitude,
        try_cast(v['artist_longitude'] AS DECIMAL(38, 18)) AS artist_longitude
    FROM loadable_records
    WHERE source = 'song'
)
SELECT * REPLACE (
    (duration - duration % 0.001)::DECIMAL(18, 3) AS duration,
    (artist_latitude - artist_latitude % 0.001)::DECIMAL(18, 3) AS artist_latitude,
    (artist_longitude - artist_longitude % 0.001)::DECIMAL(18, 3) AS artist_longitude
)
FROM exact
WHERE greatest(abs(duration), abs(artist_latitude), abs(artist_longitude), 0) < 1000000000000000
