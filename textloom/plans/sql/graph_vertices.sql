WITH e AS (
    SELECT src, dst FROM (SELECT DISTINCT link_id, src, dst FROM links WHERE dst IS NOT NULL)
)
SELECT id, bool_or(s) AS is_source FROM (
    SELECT src AS id, true AS s FROM e UNION ALL SELECT dst AS id, false AS s FROM e
) GROUP BY id
