-- uses: play_facts
WITH counted AS (
    SELECT 'event' AS kind, epoch_ms(ts // 1000 * 1000) AS t FROM staging_events
    UNION ALL SELECT 'play', epoch_ms(ts // 1000 * 1000) FROM staged_plays
    UNION ALL
    SELECT 'unmatched', epoch_ms(ts // 1000 * 1000)
    FROM staged_plays ANTI JOIN staging_songs ON artist = artist_name AND song = title
    UNION ALL SELECT 'pair', start_time FROM matched_plays
    UNION ALL SELECT 'combination', start_time FROM (SELECT DISTINCT * FROM matched_plays)
    UNION ALL SELECT 'fact', start_time FROM play_facts
)
SELECT
    t::DATE AS day,
    count(*) FILTER (kind = 'event') AS events,
    count(*) FILTER (kind = 'play') AS plays,
    count(*) FILTER (kind = 'unmatched') AS unmatched_plays,
    count(*) FILTER (kind = 'pair') AS joined_rows,
    count(*) FILTER (kind = 'pair') - count(*) FILTER (kind = 'combination') AS collapsed_rows,
    count(*) FILTER (kind = 'combination') - count(*) FILTER (kind = 'fact') AS quarantined_rows,
    count(*) FILTER (kind = 'fact') AS facts
FROM counted
GROUP BY day
