WITH instants AS (
    SELECT DISTINCT ts, make_timestamp(ts * 1000000) AS t
    FROM staging_events
    WHERE page = 'NextSong' AND abs(ts) <= 9000000000000
)
SELECT
    ts AS start_seconds, hour(t)::INTEGER AS hour, day(t)::INTEGER AS day, week(t)::INTEGER AS week,
    month(t)::INTEGER AS month, year(t)::INTEGER AS year, week(t)::INTEGER AS weekday
FROM instants
