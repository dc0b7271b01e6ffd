WITH lines AS (
    SELECT DISTINCT file_name, line_no, value FROM doc_lines
), split AS (
    SELECT file_name, line_no, value,
           CASE WHEN strpos(value, ' ') > 0 THEN substr(value, 1, strpos(value, ' ') - 1) ELSE value END AS id_field,
           CASE WHEN strpos(value, ' ') > 0 THEN substr(value, strpos(value, ' ') + 1) ELSE '' END AS body
    FROM lines
), parsed AS (
    SELECT file_name, line_no, value, body AS text,
           CASE WHEN regexp_full_match(id_field, '[+-]?[0-9]+') THEN TRY_CAST(id_field AS BIGINT) END AS doc_id,
           regexp_full_match(value, '[ \t\n\f\r*$&#/"''\\,.:;?!\[\](){}<>~_-]*') AS blank
    FROM split
), docs AS (
    SELECT file_name, line_no, doc_id, text FROM parsed WHERE doc_id IS NOT NULL OR blank
),
tok AS (
    SELECT file_name, line_no, doc_id, regexp_extract_all(text, '[^ \t\n\f\r*$&#/"''\\,.:;?!\[\](){}<>~_-]+') AS arr FROM docs WHERE doc_id IS NOT NULL
), raw_terms AS (
    SELECT file_name, line_no, doc_id, unnest(arr) AS raw, generate_subscripts(arr, 1) - 1 AS pos FROM tok
), terms AS (
    SELECT file_name, line_no, doc_id, CAST(pos AS INTEGER) AS pos, lower(regexp_replace(replace(raw, 'İ', 'i̇'), '(\p{L}\p{M}*)Σ$', '\1ς')) AS term FROM raw_terms
),
dsets AS (
    SELECT doc_id AS id, list_sort(list_distinct(list(term))) AS items FROM terms GROUP BY doc_id
), sets AS (
    SELECT id, items, len(items) AS n FROM dsets
), ex AS (
    SELECT DISTINCT doc_id AS id, term AS item FROM terms
),
cand AS (
    SELECT DISTINCT x.id AS id_a, y.id AS id_b FROM ex x JOIN ex y ON x.item = y.item
), scored AS (
    SELECT c.id_a, c.id_b, len(list_intersect(a.items, b.items)) AS inter, a.n + b.n AS sizes
    FROM cand c JOIN sets a ON a.id = c.id_a JOIN sets b ON b.id = c.id_b
    WHERE a.id < b.id
)
SELECT id_a, id_b, CAST(inter AS DOUBLE) / (sizes - inter) AS similarity
FROM scored WHERE inter * 5 >= (sizes - inter) * 4
