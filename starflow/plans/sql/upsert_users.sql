-- uses: load_log_events
WITH seen AS (
    SELECT unnest(['before', 'after']) AS moment, * FROM staging_events
    UNION ALL
    SELECT 'after', * FROM load_log_events
), latest AS (
    SELECT moment, userid, firstname, lastname, gender, level, ts, [firstname, lastname, gender, level] AS details
    FROM seen
    WHERE page = 'NextSong' AND userid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY moment, userid ORDER BY ts DESC, level DESC, firstname DESC, lastname DESC, gender DESC
    ) = 1
)
SELECT
    a.userid AS user_id, a.firstname AS first_name, a.lastname AS last_name, a.gender, a.level, a.ts AS last_ts,
    CASE
        WHEN b.userid IS NULL THEN 'inserted'
        WHEN a.details IS DISTINCT FROM b.details THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM latest a LEFT JOIN latest b ON b.userid = a.userid AND b.moment = 'before'
WHERE a.moment = 'after'
