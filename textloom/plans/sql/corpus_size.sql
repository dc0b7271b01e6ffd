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
)
SELECT count(*) AS n_docs FROM docs
