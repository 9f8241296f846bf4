-- uses: staged_plays
SELECT
    t AS start_time, hour(t)::INTEGER AS hour, day(t)::INTEGER AS day, week(t)::INTEGER AS week,
    month(t)::INTEGER AS month, year(t)::INTEGER AS year, dayofweek(t)::INTEGER AS weekday
FROM (SELECT DISTINCT epoch_ms(ts // 1000 * 1000) AS t FROM staged_plays)
