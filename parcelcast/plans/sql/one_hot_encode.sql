WITH ranked AS (
    SELECT
        id,
        column_name,
        cell,
        dense_rank() OVER (PARTITION BY column_name ORDER BY cell NULLS LAST) AS place,
        count(DISTINCT cell) OVER (PARTITION BY column_name) AS known
    FROM {{drop_duplicate_shipments}}
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (warehouse_block, shipment_mode))
)
SELECT
    id,
    column_name,
    greatest(known - 1, 0)::INT AS indicators,
    if(cell IS NOT NULL AND place > 1, place - 2, NULL)::INT AS slot,
    if(place > 1, cell, NULL) AS category
FROM ranked
