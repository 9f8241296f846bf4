-- uses: staged_plays
SELECT
    grouping(month_start, level, gender)::INTEGER AS rolled_up, month_start, level, gender, count(*) AS plays,
    count(DISTINCT userid) AS listeners, count(DISTINCT sessionid) AS sessions,
    coalesce(sum(length), 0)::BIGINT AS seconds
FROM (SELECT DISTINCT *, date_trunc('month', played_at)::DATE AS month_start FROM staged_plays)
GROUP BY CUBE (month_start, level, gender)
HAVING count(*) > 0
