WITH l AS (
    SELECT file_name, line_no, value, regexp_replace(value, '\r$', '') AS line FROM edge_lines
), f AS (
    SELECT file_name, line_no, value, line, string_split_regex(line, '[\t ]') AS fields FROM l
), p AS (
    SELECT file_name, line_no, value, line, len(fields) AS nf,
           CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN TRY_CAST(fields[2] AS BIGINT) END AS src,
           CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN TRY_CAST(fields[3] AS BIGINT) END AS dst
    FROM f
)
SELECT file_name, line_no, value,
       CASE WHEN line = '' THEN 'blank' WHEN nf < 3 THEN 'too_few_fields' ELSE 'bad_endpoint' END AS reason
FROM p WHERE line = '' OR nf < 3 OR src IS NULL OR dst IS NULL
