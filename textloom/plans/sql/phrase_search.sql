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
), asked AS (
    SELECT DISTINCT list_transform(regexp_extract_all(query_text, '[^ \t\n\f\r*$&#/"''\\,.:;?!\[\](){}<>~_-]+'), lambda x: lower(x)) AS words
    FROM lookups WHERE query_text IS NOT NULL
), lists AS (
    SELECT file_name, line_no, doc_id, list(term ORDER BY pos) AS words FROM terms GROUP BY ALL
), starts AS (
    SELECT a.words AS phrase, l.doc_id, l.words, unnest(range(1, len(l.words) - len(a.words) + 2)) AS start
    FROM asked a JOIN lists l ON len(a.words) > 0 AND list_has_all(l.words, a.words)
)
SELECT array_to_string(phrase, ' ') AS phrase, doc_id, count(*) AS n
FROM starts WHERE words[start:start + len(phrase) - 1] = phrase GROUP BY ALL
