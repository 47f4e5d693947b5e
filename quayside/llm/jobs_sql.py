"""DuckDB equivalents of the jobs expressible in SQL. Passages are matched by text, not by hash."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i + 1 : i + 10], ' ')
                   FOR i IN range(greatest(len(words) - 9, 1))]) AS passage
    FROM worded WHERE item_id IS NOT NULL AND len(words) > 0
), doc_windows AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i + 1 : i + width], ' ')
                   FOR i IN range(len(words) - width + 1)]) AS passage
    FROM worded, (SELECT DISTINCT width FROM item_windows) WHERE item_id IS NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM doc_windows JOIN item_windows USING (passage)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (doc_id) WHERE item_id IS NULL
"""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), solid AS (
    SELECT doc_id, line_no, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM lines WHERE bare <> ''
), triples AS (
    SELECT doc_id, line_no, lead(line_no, 2) OVER down AS last_no,
           [bare, lead(bare) OVER down, lead(bare, 2) OVER down] AS content
    FROM solid WINDOW down AS (PARTITION BY doc_id ORDER BY line_no)
), later AS (
    SELECT * FROM triples WHERE last_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, line_no) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(line_no, last_no + 1)) AS line_no, true AS gone FROM later
), marked AS (
    SELECT *, gone AND lag(gone) OVER (PARTITION BY doc_id ORDER BY line_no) IS NULL AS opens
    FROM lines LEFT JOIN covered USING (doc_id, line_no)
)
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       CASE WHEN count(text) > 0 THEN
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), '')
       END AS text
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

QUALITY_VERDICTS = r"""
WITH docs AS (
    SELECT doc_id, [source] AS host, coalesce(text, '') AS body, md5(body) AS content,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), passages AS (
    SELECT doc_id, unnest(range(len(words) - 7)) AS start,
           unnest([array_to_string(words[i + 1 : i + 8], ' ')
                   FOR i IN range(len(words) - 7)]) AS passage
    FROM docs
), repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(start, start + 8))))) AS n_repeat_words
    FROM (FROM passages QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1) GROUP BY doc_id
), normal AS (
    SELECT doc_id, host, content, regexp_extract_all(
        regexp_replace(lower(unnest(lines)), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS line
    FROM docs
), hosts AS (
    SELECT host, count(DISTINCT content) AS n_on_host FROM normal GROUP BY host
), boilerplate AS (
    SELECT host, line FROM normal JOIN hosts USING (host) GROUP BY host, line, n_on_host
    HAVING count(DISTINCT content) > 4 AND 100 * count(DISTINCT content) > n_on_host
), losses AS (
    SELECT doc_id, count(*) AS n_lines, sum(len(line))::BIGINT AS n_lost
    FROM normal JOIN boilerplate USING (host, line) GROUP BY doc_id
), judged AS (
    SELECT *, len(words) AS n_words,
           n_words < 20 OR 100 * coalesce(n_repeat_words, 0) > 30 * n_words AS base_failed,
           coalesce(n_words - n_lost < 20 OR 2 * n_lost > n_words, false) AS depleted
    FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id)
)
SELECT doc_id, n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words, base_failed,
       NOT (base_failed OR depleted) AS kept, coalesce(n_lines, 0) AS n_removed_lines,
       coalesce(n_lost, 0) AS n_removed_words, depleted
FROM judged
"""
