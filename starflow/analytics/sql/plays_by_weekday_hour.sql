-- uses: play_facts
SELECT
    (slot // 24)::INTEGER AS weekday, (slot % 24)::INTEGER AS hour, count(start_time) AS plays,
    count(*) FILTER (level = 'paid') AS paid_plays, count(DISTINCT user_id) AS listeners,
    plays / (SELECT greatest(count(*), 1) FROM play_facts) AS share
FROM range(168) AS slots(slot) LEFT JOIN play_facts ON dayofweek(start_time) * 24 + hour(start_time) = slot
GROUP BY slot
