-- uses: play_facts
WITH counts AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS plays FROM play_facts GROUP BY ALL
), ranking AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id))::INTEGER AS position
    FROM counts
)
SELECT
    week_start, position, song_id, plays,
    (
        SELECT position FROM ranking p WHERE p.song_id = r.song_id AND p.week_start = r.week_start - 7
    ) AS previous_position,
    (
        SELECT count(*)::INTEGER FROM ranking p
        WHERE p.song_id = r.song_id AND p.week_start <= r.week_start AND p.position <= 40
    ) AS weeks_on_chart
FROM ranking r
WHERE position <= 40
