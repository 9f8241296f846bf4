-- uses: play_facts, build_users, build_songs, build_artists, build_time
SELECT
    f.start_time, f.user_id, f.level, f.song_id, f.artist_id, f.session_id,
    u.first_name, u.last_name, u.gender, u.level AS user_level,
    s.title, s.year AS song_year, s.duration,
    a.name AS artist_name, a.location AS artist_location, a.latitude, a.longitude,
    t.hour, t.week, t.weekday
FROM play_facts f
JOIN build_users u ON u.user_id = f.user_id
JOIN build_songs s ON s.song_id = f.song_id
JOIN build_artists a ON a.artist_id = f.artist_id
JOIN build_time t ON t.start_time = f.start_time
