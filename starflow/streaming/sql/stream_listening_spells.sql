-- uses: staged_plays
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS idle
    FROM (SELECT DISTINCT userid, ts FROM staged_plays WHERE userid IS NOT NULL)
)
SELECT userid AS user_id, epoch_ms(min(ts)) AS started_at, epoch_ms(max(ts)) AS ended_at, count(*) AS plays
FROM (SELECT *, count(*) FILTER (idle > 30 * 60 * 1000) OVER (PARTITION BY userid ORDER BY ts) AS spell FROM gaps)
GROUP BY userid, spell
