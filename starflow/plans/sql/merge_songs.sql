-- uses: delivered_songs
WITH stored AS (
    SELECT song_id, struct_pack(title, artist_id, year, duration) AS earlier
    FROM staging_songs
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY year DESC, duration DESC, title DESC, artist_id DESC) = 1
), arrived AS (
    SELECT song_id, struct_pack(title, artist_id, year, duration) AS later
    FROM delivered_songs JOIN song_files USING (file_path)
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY modified_at DESC, file_path DESC) = 1
)
SELECT
    song_id,
    unnest(coalesce(later, earlier)),
    CASE
        WHEN earlier IS NULL THEN 'inserted'
        WHEN coalesce(later, earlier) IS DISTINCT FROM earlier THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM stored FULL JOIN arrived USING (song_id)
