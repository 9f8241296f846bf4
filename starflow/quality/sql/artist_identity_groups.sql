WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, nullif(artist_name, '') AS name FROM staging_songs WHERE artist_id IS NOT NULL
), reachable AS (
    SELECT DISTINCT artist_id, artist_id AS other_id FROM credits
    UNION
    SELECT r.artist_id, b.artist_id
    FROM reachable r JOIN credits a ON a.artist_id = r.other_id JOIN credits b ON b.name = a.name
)
SELECT
    r.artist_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size,
    count(DISTINCT song_id) AS group_songs
FROM reachable r JOIN staging_songs s ON s.artist_id = r.other_id
GROUP BY r.artist_id
