-- uses: play_facts
-- open: songplay_id
SELECT * FROM play_facts
