WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN generate_series(1, greatest(len(words) - 9, 1))])
            AS phrase
    FROM texts
    WHERE is_item AND len(words) > 0
), widths AS (
    SELECT id AS doc_id, words, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM texts WHERE NOT is_item
), stretches AS (
    SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN generate_series(1, len(words) - width + 1)])
            AS phrase
    FROM widths
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM stretches JOIN windows USING (phrase, width)
), hits AS (
    SELECT doc_id AS id, count(DISTINCT word) AS words_hit, list_sort(list_distinct(list(item))) AS items
    FROM hit_words
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, words_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
