-- The secrets of a fixed shape. A match ends where the texts between the matches and the matches so far add up to.
-- open: spans
WITH assignment AS (
    -- Both cases are spelled out, since (?i) would also match the long s and the Kelvin sign.
    SELECT '([Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]'
        || '|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)' AS pattern
), pieces AS (
    SELECT doc_id, 1 AS kind_no, 'assign' AS kind, 8 AS least, regexp_split_to_array(text, pattern) AS gaps,
        regexp_extract_all(text, pattern) AS matches,
        [regexp_extract(match, '[:=] *["'']?(.*)', 1) FOR match IN matches] AS secrets
    FROM documents, assignment
    UNION ALL
    SELECT doc_id, 2, 'access', 16, regexp_split_to_array(text, 'AKIA[A-Z0-9]+'),
        regexp_extract_all(text, 'AKIA[A-Z0-9]+') AS matches, matches
    FROM documents
    UNION ALL
    SELECT doc_id, 3, 'hex', 32, regexp_split_to_array(text, '[0-9a-f]{32,}'),
        regexp_extract_all(text, '[0-9a-f]{32,}') AS matches, matches
    FROM documents
), numbered AS (
    SELECT *, generate_subscripts(matches, 1) AS n FROM pieces
), spans AS (
    SELECT doc_id, kind_no, kind, length(array_to_string(gaps[:n] || matches[:n], '')) AS stop,
        stop - length(matches[n]) AS start
    FROM numbered
    WHERE length(secrets[n]) >= least
)
SELECT doc_id,
    count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, kind_no), '')) AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
