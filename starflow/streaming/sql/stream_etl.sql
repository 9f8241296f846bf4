-- uses: delivered_facts
-- open: songplay_id
SELECT * FROM delivered_facts
