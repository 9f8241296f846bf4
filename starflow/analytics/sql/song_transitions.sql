-- uses: ordered_listens
SELECT
    artist AS from_artist, song AS from_song, to_artist, to_song, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS probability
FROM ordered_listens
WHERE to_song IS NOT NULL
GROUP BY artist, song, to_artist, to_song
