-- uses: staged_plays
WITH played AS (
    SELECT artist, song, length, count(*) AS plays FROM staged_plays GROUP BY ALL
), candidates AS (
    SELECT played.*, song_id, duration, artist = artist_name AND song = title AS is_exact
    FROM played LEFT JOIN staging_songs
        ON trim(regexp_replace(lower(nfc_normalize(artist)), ' +', ' ', 'g'), ' ')
            = trim(regexp_replace(lower(nfc_normalize(artist_name)), ' +', ' ', 'g'), ' ')
        AND trim(regexp_replace(lower(nfc_normalize(song)), ' +', ' ', 'g'), ' ')
            = trim(regexp_replace(lower(nfc_normalize(title)), ' +', ' ', 'g'), ' ')
)
SELECT
    artist, song, length, plays, song_id,
    CASE WHEN song_id IS NULL THEN 'none' WHEN is_exact THEN 'exact' ELSE 'normalized' END AS match_kind
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY artist, song, length ORDER BY is_exact DESC, abs(duration - length) NULLS LAST, song_id
) = 1
