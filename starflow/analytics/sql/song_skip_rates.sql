-- uses: staged_plays
WITH heard AS (
    SELECT DISTINCT sessionid, ts, artist, song, length FROM staged_plays
), timed AS (
    SELECT a.*, b.ts - a.ts AS gap FROM heard a ASOF LEFT JOIN heard b ON b.sessionid = a.sessionid AND b.ts > a.ts
)
SELECT
    artist, song, count(*) AS listens, count(gap) FILTER (length > 0) AS judged,
    count(*) FILTER (length > 0 AND gap < length::HUGEINT * 500) AS skipped, skipped / nullif(judged, 0) AS skip_rate
FROM timed
WHERE artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
