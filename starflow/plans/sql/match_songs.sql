-- uses: staged_plays
SELECT artist, song, ts, userid, level, sessionid, location, useragent, song_id, artist_id
FROM staged_plays
JOIN (
    SELECT DISTINCT artist_name, title, song_id, artist_id FROM staging_songs
) ON artist = artist_name AND song = title
