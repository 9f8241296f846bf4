-- uses: staged_plays
SELECT
    userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
    min(ts) OVER (PARTITION BY userid) AS first_ts, ts AS last_ts
FROM staged_plays
WHERE userid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY userid ORDER BY ts DESC, level DESC, firstname DESC, lastname DESC, gender DESC
) = 1
