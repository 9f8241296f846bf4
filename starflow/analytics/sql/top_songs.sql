-- uses: play_facts
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, song_id))::INTEGER AS rank, song_id, title, artist_name,
    count(*) AS plays, count(DISTINCT user_id) AS listeners, count(*) FILTER (level = 'paid') AS paid_plays
FROM play_facts
JOIN (SELECT song_id, min(title) AS title, min(artist_name) AS artist_name FROM staging_songs GROUP BY song_id)
    USING (song_id)
GROUP BY song_id, title, artist_name
QUALIFY rank <= 100
