-- uses: loadable_records
SELECT
    file_path,
    try_cast(v['num_songs'] AS INTEGER) AS num_songs,
    v['artist_id'] AS artist_id,
    try_cast(trunc(try_cast(v['artist_longitude'] AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) AS artist_longitude,
    try_cast(trunc(try_cast(v['artist_latitude'] AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) AS artist_latitude,
    v['artist_location'] AS artist_location,
    v['artist_name'] AS artist_name,
    v['song_id'] AS song_id,
    v['title'] AS title,
    try_cast(trunc(try_cast(v['duration'] AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) AS duration,
    try_cast(v['year'] AS INTEGER) AS year
FROM loadable_records
WHERE source = 'song'
