-- uses: load_log_events
WITH totals AS (
    SELECT
        epoch_ms(ts)::DATE AS day, count(*) AS plays, count(DISTINCT userid) AS listeners,
        coalesce(sum(length), 0)::BIGINT AS seconds
    FROM (SELECT * FROM staging_events UNION SELECT * FROM load_log_events)
    WHERE page = 'NextSong'
    GROUP BY day
)
SELECT *, day IN (SELECT epoch_ms(ts)::DATE FROM load_log_events WHERE page = 'NextSong') AS refreshed FROM totals
