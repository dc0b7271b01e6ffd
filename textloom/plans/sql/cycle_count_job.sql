WITH l AS (
    SELECT file_name, line_no, value, regexp_replace(value, '\r$', '') AS line FROM edge_lines
), f AS (
    SELECT file_name, line_no, value, line, string_split_regex(line, '[\t ]') AS fields FROM l
), p AS (
    SELECT file_name, line_no, value, line, len(fields) AS nf,
           CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN TRY_CAST(fields[2] AS BIGINT) END AS src,
           CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN TRY_CAST(fields[3] AS BIGINT) END AS dst
    FROM f
),
e AS (SELECT src, dst FROM p WHERE nf >= 3 AND src IS NOT NULL AND dst IS NOT NULL AND line <> ''),
se AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst)
SELECT CAST(3 AS INTEGER) AS k, CAST(count(*) AS BIGINT) AS n_cycles FROM (SELECT DISTINCT list_sort([a.src, b.src, c.src]) AS s
    FROM se a JOIN se b ON a.dst = b.src JOIN se c ON b.dst = c.src AND c.dst = a.src
    WHERE len(list_distinct([a.src, b.src, c.src])) = 3)
