-- uses: delivered_events
WITH records AS (
    SELECT
        try_cast(split(file_path, '/')[-1][:10] AS DATE) AS file_day,
        (file_day - epoch_ms(ts)::DATE)::INTEGER AS lag_days,
        json_array(*COLUMNS(* EXCLUDE (file_path))) AS event
    FROM delivered_events
)
SELECT
    file_day, lag_days, count(*) AS records,
    count(*) FILTER (event IN (SELECT json_array(*COLUMNS(*)) FROM staging_events)) AS already_staged
FROM records
GROUP BY file_day, lag_days
