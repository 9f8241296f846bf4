-- uses: facts_by_origin
SELECT DISTINCT fact.* FROM facts_by_origin WHERE play_origin = 'delivered' AND song_origin = 'delivered'
