-- uses: staged_plays
WITH visits AS (
    SELECT *, min(week) OVER (PARTITION BY userid) AS cohort_week, max(week) OVER () AS last_week
    FROM (
        SELECT DISTINCT userid, date_trunc('week', played_at)::DATE AS week FROM staged_plays WHERE userid IS NOT NULL
    )
)
SELECT
    cohort_week, n::INTEGER AS weeks_since, count(DISTINCT userid) AS cohort_size,
    count(*) FILTER (week - cohort_week = 7 * n) AS active_users, active_users / cohort_size AS retention
FROM (SELECT *, unnest(range((last_week - cohort_week) // 7 + 1)) AS n FROM visits)
GROUP BY cohort_week, n
