-- uses: facts_by_origin, play_facts
-- open: songplay_id
SELECT fact.*
FROM facts_by_origin ANTI JOIN staging_songs USING (artist_name, title)
WHERE play_origin = 'staged'
EXCEPT
SELECT * FROM play_facts
