SELECT
    date_trunc('week', epoch_ms(ts))::DATE AS week_start,
    coalesce(nullif(lower(regexp_extract(split(useragent, '(')[2], '^[A-Za-z]*')), ''), 'unknown') AS platform,
    count(*) AS events,
    count(*) FILTER (page = 'NextSong') AS plays,
    count(DISTINCT userid) AS users,
    count(*) FILTER (status >= 400) AS errors,
    errors / count(*) AS error_rate
FROM (SELECT DISTINCT * FROM staging_events)
GROUP BY week_start, platform
