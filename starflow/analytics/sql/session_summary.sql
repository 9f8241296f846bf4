SELECT
    sessionid AS session_id, min(userid) AS user_id, epoch_ms(min(ts)) AS started_at, max(ts) - min(ts) AS duration_ms,
    count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
    first(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS entry_page,
    last(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS exit_page
FROM (SELECT DISTINCT * FROM staging_events)
GROUP BY sessionid
