-- uses: ordered_listens
WITH RECURSIVE moves AS (
    SELECT artist, song, to_artist, to_song, count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS share
    FROM ordered_listens
    WHERE artist <> to_artist OR song <> to_song
    GROUP BY artist, song, to_artist, to_song
), nodes AS (
    SELECT artist, song, count(*) OVER () AS n FROM ordered_listens GROUP BY artist, song
), scores AS (
    SELECT 0 AS step, artist, song, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT
        step + 1, artist, song, n,
        0.15 / n + 0.85 * coalesce(received, 0)
            + 0.85 * (SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN moves USING (artist, song)) / n
    FROM scores
    LEFT JOIN (
        SELECT to_artist AS artist, to_song AS song, sum(score * share) AS received
        FROM scores JOIN moves USING (artist, song)
        GROUP BY to_artist, to_song
    ) USING (artist, song)
    WHERE step < 20
)
SELECT artist, song, score FROM scores WHERE step = 20
