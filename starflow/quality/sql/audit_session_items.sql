SELECT
    sessionid AS session_id,
    count(*) AS events,
    count(*) FILTER (iteminsession IS NULL OR iteminsession < 0) AS unnumbered,
    greatest(max(iteminsession)::BIGINT + 1, 0)
        - count(DISTINCT iteminsession) FILTER (iteminsession >= 0) AS missing_items,
    count(*) FILTER (iteminsession >= 0) - count(DISTINCT iteminsession) FILTER (iteminsession >= 0) AS repeated_items,
    count(DISTINCT userid) AS users
FROM staging_events
GROUP BY sessionid
HAVING unnumbered + missing_items + repeated_items > 0 OR users > 1
