WITH segments AS (
    SELECT id AS shipment_id, column_name, category
    FROM {{drop_duplicate_shipments}}
    UNPIVOT (category FOR column_name IN (shipment_mode, importance, warehouse_block))
),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM {{logged_predictions}}
    JOIN segments USING (shipment_id)
    WINDOW rising AS (PARTITION BY model, column_name, category ORDER BY probability)
)
SELECT
    model,
    column_name,
    category,
    count(*) AS row_count,
    avg((label = prediction)::INT) AS accuracy,
    (avg(mean_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS roc_auc
FROM ranked
GROUP BY model, column_name, category
