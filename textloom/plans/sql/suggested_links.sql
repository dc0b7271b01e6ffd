-- Vertices that most link targets of a vertex link to, ten at most for each.
WITH edges AS (SELECT DISTINCT src, dst FROM links WHERE src <> dst),
counts AS (
    SELECT a.src AS id, b.dst AS suggested, count(*) AS n_via
    FROM edges a JOIN edges b ON a.dst = b.src
    WHERE a.src <> b.dst AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.src = a.src AND e.dst = b.dst)
    GROUP BY ALL
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY n_via DESC, suggested) AS rank, suggested, n_via
FROM counts QUALIFY rank <= 10
