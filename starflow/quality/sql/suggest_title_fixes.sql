-- DuckDB measures edits in bytes, so each character of a pair is first replaced by a one-byte code.
-- uses: unmatched_plays
WITH pairs AS (
    SELECT artist, song, title, song_id, plays, list_distinct(split(song || title, '')) AS alphabet
    FROM unmatched_plays JOIN staging_songs ON artist_name = artist
    WHERE abs(length(song) - length(title)) <= 2
), measured AS (
    SELECT *, levenshtein(translate(song, letters, codes), translate(title, letters, codes))::INTEGER AS distance
    FROM (
        SELECT
            *, array_to_string(alphabet, '') AS letters,
            array_to_string([chr(n::INTEGER) FOR n IN range(1, len(alphabet) + 1)], '') AS codes
        FROM pairs
    )
)
SELECT artist, song, title AS suggested_title, song_id, distance, plays
FROM measured
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, title, song_id) = 1
