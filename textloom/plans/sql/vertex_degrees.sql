WITH e AS (
    SELECT src, dst FROM (SELECT DISTINCT link_id, src, dst FROM links WHERE dst IS NOT NULL)
)
SELECT id, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree FROM (
    SELECT src AS id, 1 AS o, 0 AS i FROM e UNION ALL SELECT dst AS id, 0 AS o, 1 AS i FROM e
) GROUP BY id
