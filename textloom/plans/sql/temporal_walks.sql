WITH l AS (
    SELECT DISTINCT ON (link_id) link_id, src, dst, created_at AS t FROM links WHERE dst IS NOT NULL
)
SELECT [a.link_id, b.link_id, c.link_id] AS link_ids, [a.src, b.src, c.src, c.dst] AS path
FROM l a
JOIN l b ON b.src = a.dst AND b.t > a.t AND b.t <= a.t + INTERVAL 24 HOUR
JOIN l c ON c.src = b.dst AND c.t > b.t AND c.t <= b.t + INTERVAL 24 HOUR
