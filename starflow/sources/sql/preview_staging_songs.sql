-- uses: load_song_files
SELECT * FROM load_song_files ORDER BY song_id, COLUMNS(*) NULLS FIRST LIMIT 5
