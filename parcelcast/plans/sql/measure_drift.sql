WITH both_sides AS (
    SELECT *, false AS asked FROM {{labelled_shipments}}
    UNION ALL BY NAME
    SELECT DISTINCT *, true AS asked FROM scoring_requests
),
ranked AS (
    SELECT
        column_name,
        asked,
        observed BETWEEN min(observed) FILTER (NOT asked) OVER whole AND max(observed) FILTER (NOT asked) OVER whole
            AS within_history,
        count(*) FILTER (NOT asked) OVER rising / nullif(count(*) FILTER (NOT asked) OVER whole, 0) AS history_share,
        count(*) FILTER (asked) OVER rising / nullif(count(*) FILTER (asked) OVER whole, 0) AS request_share
    FROM both_sides
    UNPIVOT (observed FOR column_name IN (care_calls, rating, cost, prior_purchases, discount, weight_g))
    WINDOW whole AS (PARTITION BY column_name), rising AS (PARTITION BY column_name ORDER BY observed)
)
SELECT
    column_name,
    count(*) FILTER (NOT asked) AS history_count,
    count(*) FILTER (asked) AS request_count,
    max(abs(history_share - request_share)) AS ks_distance,
    count(*) FILTER (asked AND within_history IS NOT TRUE) AS beyond_history
FROM ranked
GROUP BY column_name
