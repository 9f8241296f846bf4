-- uses: play_facts
SELECT
    location,
    (row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, artist_id))::INTEGER AS rank,
    artist_id,
    count(*) AS plays,
    count(DISTINCT user_id) AS listeners,
    (count(*) / sum(count(*)) OVER (PARTITION BY location))
        / (sum(count(*)) OVER (PARTITION BY artist_id) / sum(count(*)) OVER ()) AS lift
FROM play_facts
WHERE location IS NOT NULL
GROUP BY location, artist_id
QUALIFY rank <= 5
