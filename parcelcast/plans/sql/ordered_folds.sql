SELECT
    id,
    label,
    (5 * (row_number() OVER (same_label ORDER BY id) - 1) // count(*) OVER same_label)::INT AS fold
FROM {{labelled_shipments}}
WINDOW same_label AS (PARTITION BY label)
