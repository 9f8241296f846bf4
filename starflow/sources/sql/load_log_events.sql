-- uses: delivered_events
SELECT * EXCLUDE (file_path) FROM delivered_events
