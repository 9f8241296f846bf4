-- The distinct plays of named songs, each with the next one in its session.
-- uses: staged_plays
SELECT *, lead(artist) OVER session AS to_artist, lead(song) OVER session AS to_song
FROM (SELECT DISTINCT sessionid, ts, artist, song FROM staged_plays WHERE artist IS NOT NULL AND song IS NOT NULL)
WINDOW session AS (PARTITION BY sessionid ORDER BY ts, artist, song)
