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
SELECT CAST(k AS INTEGER) AS k, n AS n_cycles FROM (
    SELECT 1 AS k, count(DISTINCT src) AS n FROM e WHERE src = dst
    UNION ALL SELECT 2, count(DISTINCT list_sort([a.src, b.src])) FROM se a
        JOIN se b ON a.dst = b.src AND b.src <> a.src AND b.dst = a.src
    UNION ALL SELECT 3, count(DISTINCT list_sort([a.src, b.src, c.src])) FROM se a
        JOIN se b ON a.dst = b.src AND b.src <> a.src
        JOIN se c ON b.dst = c.src AND c.src <> a.src AND c.src <> b.src AND c.dst = a.src
    UNION ALL SELECT 4, count(DISTINCT list_sort([a.src, b.src, c.src, d.src])) FROM se a
        JOIN se b ON a.dst = b.src AND b.src <> a.src
        JOIN se c ON b.dst = c.src AND c.src <> a.src AND c.src <> b.src
        JOIN se d ON c.dst = d.src AND d.src <> a.src AND d.src <> b.src AND d.src <> c.src AND d.dst = a.src
    UNION ALL SELECT 5, count(DISTINCT list_sort([a.src, b.src, c.src, d.src, e.src])) FROM se a
        JOIN se b ON a.dst = b.src AND b.src <> a.src
        JOIN se c ON b.dst = c.src AND c.src <> a.src AND c.src <> b.src
        JOIN se d ON c.dst = d.src AND d.src <> a.src AND d.src <> b.src AND d.src <> c.src
        JOIN se e ON d.dst = e.src AND e.src <> a.src AND e.src <> b.src AND e.src <> c.src AND e.src <> d.src AND e.dst = a.src
    UNION ALL SELECT 6, count(DISTINCT list_sort([a.src, b.src, c.src, d.src, e.src, f.src])) FROM se a
        JOIN se b ON a.dst = b.src AND b.src <> a.src
        JOIN se c ON b.dst = c.src AND c.src <> a.src AND c.src <> b.src
        JOIN se d ON c.dst = d.src AND d.src <> a.src AND d.src <> b.src AND d.src <> c.src
        JOIN se e ON d.dst = e.src AND e.src <> a.src AND e.src <> b.src AND e.src <> c.src AND e.src <> d.src
        JOIN se f ON e.dst = f.src AND f.src <> a.src AND f.src <> b.src AND f.src <> c.src AND f.src <> d.src AND f.src <> e.src AND f.dst = a.src
)
