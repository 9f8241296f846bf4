-- uses: staged_plays
WITH visits AS (
    SELECT DISTINCT userid, played_at::DATE AS visit, min(played_at::DATE) OVER (PARTITION BY userid) AS first_visit
    FROM staged_plays
    WHERE userid IS NOT NULL
)
SELECT
    day,
    count(DISTINCT userid) FILTER (visit = day) AS daily,
    count(DISTINCT userid) FILTER (visit > day - 7) AS weekly,
    count(DISTINCT userid) AS monthly,
    count(DISTINCT userid) FILTER (first_visit = day) AS new_listeners,
    daily / monthly AS stickiness
FROM (SELECT DISTINCT visit AS day FROM visits) JOIN visits ON visit BETWEEN day - 27 AND day
GROUP BY day
