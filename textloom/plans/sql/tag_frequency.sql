WITH s AS (
    SELECT set_id AS id, list_sort(list_distinct(list_filter(items, lambda x: x IS NOT NULL))) AS items FROM tag_sets
), sets AS (
    SELECT id, items, len(items) AS n FROM s WHERE len(items) > 0
), ex AS (
    SELECT id, unnest(items) AS item FROM sets
)
SELECT item, count(*) AS n_sets FROM ex GROUP BY item
