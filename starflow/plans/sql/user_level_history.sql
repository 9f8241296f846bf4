-- uses: staged_plays
WITH changes AS (
    SELECT userid, played_at, max(level) AS level
    FROM staged_plays
    WHERE userid IS NOT NULL AND level IS NOT NULL
    GROUP BY userid, played_at
    QUALIFY max(level) IS DISTINCT FROM lag(max(level)) OVER (PARTITION BY userid ORDER BY played_at)
)
SELECT
    userid AS user_id, (row_number() OVER history)::INTEGER AS version, level, played_at AS valid_from,
    lead(played_at) OVER history AS valid_to, lead(played_at) OVER history IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY userid ORDER BY played_at)
