SELECT *, epoch_ms(ts // 1000 * 1000) AS start_time FROM staging_events WHERE page = 'NextSong'
