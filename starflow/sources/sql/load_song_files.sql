-- uses: delivered_songs
SELECT * EXCLUDE (file_path) FROM delivered_songs
