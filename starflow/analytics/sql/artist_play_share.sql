-- uses: play_facts
WITH weighted AS (
    SELECT
        month_start, artist_id,
        1 / count(*) OVER (PARTITION BY month_start, user_id)
            / count(DISTINCT user_id) OVER (PARTITION BY month_start) AS weight
    FROM (SELECT *, date_trunc('month', start_time)::DATE AS month_start FROM play_facts)
), shares AS (
    SELECT
        month_start, artist_id, count(*) AS plays,
        count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS play_share, sum(weight) AS listener_share
    FROM weighted
    GROUP BY month_start, artist_id
)
SELECT *, sum(play_share) OVER (PARTITION BY month_start ORDER BY plays DESC, artist_id) AS cumulative_share
FROM shares
