WITH names AS (
    SELECT artist_id, artist_name AS name FROM staging_songs WHERE artist_name <> '' GROUP BY artist_id, artist_name
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(DISTINCT song_id) DESC, artist_name) = 1
), locations AS (
    SELECT artist_id, artist_location AS location FROM staging_songs WHERE artist_location <> ''
    GROUP BY artist_id, artist_location
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(DISTINCT song_id) DESC, artist_location) = 1
), places AS (
    SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude
    FROM staging_songs
    WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL
    GROUP BY artist_id, artist_latitude, artist_longitude
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(DISTINCT song_id) DESC, latitude, longitude) = 1
)
SELECT artist_id, name, location, latitude, longitude, songs
FROM (SELECT artist_id, count(DISTINCT song_id) AS songs FROM staging_songs WHERE artist_id IS NOT NULL GROUP BY ALL)
LEFT JOIN names USING (artist_id)
LEFT JOIN locations USING (artist_id)
LEFT JOIN places USING (artist_id)
