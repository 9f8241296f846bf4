-- uses: play_facts
SELECT
    decade, count(DISTINCT s.song_id) AS songs, count(DISTINCT f.song_id) AS played_songs, count(f.song_id) AS plays,
    played_songs / songs AS reach
FROM (SELECT song_id, max(year) FILTER (year > 0) // 10 * 10 AS decade FROM staging_songs GROUP BY song_id) s
LEFT JOIN play_facts f ON f.song_id = s.song_id
GROUP BY decade
