WITH e AS (
    SELECT src, dst FROM (SELECT DISTINCT link_id, src, dst FROM links WHERE dst IS NOT NULL)
)
SELECT a.src AS id, count(*) AS n_closed
FROM e a JOIN e b ON a.dst = b.src JOIN e c ON b.dst = c.src AND c.dst = a.src GROUP BY a.src
