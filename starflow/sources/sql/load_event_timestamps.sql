-- uses: delivered_events
SELECT sessionid, iteminsession, userid, page, epoch_ms(e.ts) AS ts, epoch_ms(e.registration::BIGINT) AS registration
FROM delivered_events e
WHERE least(e.ts, e.registration) >= epoch_ms(TIMESTAMP '0001-01-01')
    AND greatest(e.ts, e.registration) < epoch_ms(TIMESTAMP '10000-01-01')
