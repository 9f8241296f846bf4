-- uses: staged_plays
SELECT
    artist,
    song,
    CASE
        WHEN artist IS NULL OR song IS NULL THEN 'missing_name'
        WHEN artist IN (SELECT artist_name FROM staging_songs) THEN 'unknown_title'
        ELSE 'unknown_artist'
    END AS reason,
    count(*) AS plays, count(DISTINCT userid) AS listeners, min(ts) AS first_ts, max(ts) AS last_ts
FROM staged_plays ANTI JOIN staging_songs ON artist = artist_name AND song = title
GROUP BY artist, song
