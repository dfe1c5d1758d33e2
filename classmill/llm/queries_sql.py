"""DuckDB reference SQL for the corpus queries, or the parts of them expressible in plain SQL."""

DEDUPLICATED_LINES = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
filled AS (
    SELECT doc_id, line_no, trim(line, ' ' || chr(9) || chr(13)) AS line FROM lines
    WHERE trim(line, ' ' || chr(9) || chr(13)) <> ''),
windows AS (
    SELECT doc_id, line_no, list(line) OVER three AS lines, list(line_no) OVER three AS covered
    FROM filled
    WINDOW three AS (
        PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
later AS (
    SELECT * FROM windows WHERE len(lines) = 3
    QUALIFY row_number() OVER (PARTITION BY lines ORDER BY doc_id, line_no) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(covered) AS line_no FROM later),
kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY line_no) AS rest
    FROM lines ANTI JOIN removed USING (doc_id, line_no) GROUP BY doc_id)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
       (SELECT count(*) FROM filled WHERE filled.doc_id = d.doc_id) AS n_lines,
       (SELECT count(*) FROM removed WHERE removed.doc_id = d.doc_id) AS n_lines_removed
FROM documents d LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id AS id, text, true AS is_doc FROM documents
    UNION ALL SELECT item_id, text, false FROM benchmark),
worded AS (
    SELECT id, is_doc, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE NOT is_doc),
passages AS (
    SELECT id, is_doc, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS passage
    FROM worded JOIN widths ON width > 0 AND (is_doc OR width = least(len(words), 10))),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.width)) AS word
    FROM passages doc JOIN passages item USING (passage) WHERE doc.is_doc AND NOT item.is_doc),
totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       totals.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (id) WHERE is_doc
"""

SOURCE_SIZES = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents)
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM sized
"""
