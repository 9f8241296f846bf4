-- uses: staged_plays
SELECT
    date_trunc('hour', played_at) AS hour_start, level, count(*) AS plays, coalesce(sum(length), 0)::BIGINT AS seconds
FROM (SELECT DISTINCT * FROM staged_plays)
GROUP BY hour_start, level
