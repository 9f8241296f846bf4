-- uses: matched_plays
SELECT DISTINCT * FROM matched_plays WHERE user_id IS NOT NULL AND level IS NOT NULL AND artist_id IS NOT NULL
