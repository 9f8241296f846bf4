-- uses: staged_plays
SELECT
    artist_name, title, list_sort(list(DISTINCT song_id)) AS song_ids, count(DISTINCT artist_id) AS artist_ids,
    (SELECT count(*) FROM staged_plays WHERE artist = artist_name AND song = title) AS plays
FROM staging_songs
WHERE artist_name IS NOT NULL AND title IS NOT NULL
GROUP BY artist_name, title
HAVING count(DISTINCT song_id) > 1
