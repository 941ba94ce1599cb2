WITH both_sides AS (
    SELECT *, true AS in_history FROM {{labelled_shipments}}
    UNION ALL BY NAME
    SELECT DISTINCT *, false AS in_history FROM scoring_requests
),
counts AS (
    SELECT
        column_name,
        category,
        count(*) FILTER (in_history) AS history_count,
        count(*) FILTER (NOT in_history) AS request_count
    FROM both_sides
    UNPIVOT (category FOR column_name IN (warehouse_block, shipment_mode, importance, gender))
    GROUP BY column_name, category
)
SELECT
    *,
    history_count / nullif(sum(history_count) OVER (PARTITION BY column_name), 0) AS history_share,
    request_count / nullif(sum(request_count) OVER (PARTITION BY column_name), 0) AS request_share,
    history_count = 0 AS unseen
FROM counts
