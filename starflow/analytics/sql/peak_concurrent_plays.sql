-- uses: staged_plays
WITH occupied AS (
    SELECT floor(ts / 1000)::BIGINT + unnest(range(length::BIGINT)) AS second
    FROM (SELECT DISTINCT sessionid, ts, length FROM staged_plays WHERE length BETWEEN 1 AND 86400)
), levels AS (
    SELECT epoch_ms(second * 1000) AS t, count(*) AS playing FROM occupied GROUP BY second
)
SELECT
    date_trunc('hour', t) AS hour_start, max(playing) AS peak_plays, first(t ORDER BY playing DESC, t) AS peak_at,
    sum(playing)::BIGINT AS play_seconds
FROM levels
GROUP BY hour_start
