-- uses: ordered_listens
WITH counts AS (
    SELECT
        time_bucket(INTERVAL 6 HOUR, epoch_ms(ts)) - to_hours(back) AS period_start, artist, song, count(*) AS listens
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM ordered_listens)
    GROUP BY ALL
)
SELECT
    period_start, (row_number() OVER (PARTITION BY period_start ORDER BY listens DESC, artist, song))::INTEGER AS rank,
    artist, song, listens
FROM counts
QUALIFY rank <= 10
