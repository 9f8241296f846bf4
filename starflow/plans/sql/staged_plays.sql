SELECT *, epoch_ms(ts) AS played_at FROM staging_events WHERE page = 'NextSong'
