-- uses: delivered_facts, delivered_keys
-- open: songplay_id
SELECT
    *, hour(start_time)::INTEGER AS hour, dayofweek(start_time)::INTEGER AS weekday,
    (SELECT count(*) FROM delivered_keys WHERE table_name = 'users' AND key = user_id::VARCHAR) AS user_rows,
    (SELECT count(*) FROM delivered_keys WHERE table_name = 'songs' AND key = song_id) AS song_rows,
    (SELECT count(*) FROM delivered_keys WHERE table_name = 'artists' AND key = artist_id) AS artist_rows
FROM delivered_facts
