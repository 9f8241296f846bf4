-- uses: loadable_records
SELECT
    file_path,
    v['artist'] AS artist,
    v['auth'] AS auth,
    v['firstname'] AS firstname,
    v['gender'] AS gender,
    try_cast(v['iteminsession'] AS INTEGER) AS iteminsession,
    v['lastname'] AS lastname,
    try_cast(trunc(try_cast(v['length'] AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) AS length,
    v['level'] AS level,
    v['location'] AS location,
    v['method'] AS method,
    v['page'] AS page,
    try_cast(trunc(try_cast(v['registration'] AS DECIMAL(38, 18))) AS DECIMAL(18, 0)) AS registration,
    try_cast(v['sessionid'] AS BIGINT) AS sessionid,
    v['song'] AS song,
    try_cast(v['status'] AS INTEGER) AS status,
    try_cast(v['ts'] AS BIGINT) AS ts,
    v['useragent'] AS useragent,
    try_cast(v['userid'] AS BIGINT) AS userid
FROM loadable_records
WHERE source = 'log'
