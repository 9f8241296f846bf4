-- uses: facts_by_origin
-- open: songplay_id
SELECT fact.*, load_no
FROM (
    SELECT fact, min(if(play_origin = 'staged', 1, 2)) AS load_no
    FROM facts_by_origin
    WHERE play_origin = 'delivered' OR song_origin = 'staged'
    GROUP BY fact
)
