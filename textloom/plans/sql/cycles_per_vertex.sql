WITH e AS (
    SELECT src, dst FROM (SELECT DISTINCT link_id, src, dst FROM links WHERE dst IS NOT NULL)
),
se AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst),
tri AS (SELECT DISTINCT list_sort([a.src, b.src, c.src]) AS s
    FROM se a JOIN se b ON a.dst = b.src JOIN se c ON b.dst = c.src AND c.dst = a.src
    WHERE len(list_distinct([a.src, b.src, c.src])) = 3)
SELECT id, count(*) AS n_sets FROM (SELECT unnest(s) AS id FROM tri) GROUP BY id
