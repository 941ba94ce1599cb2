WITH RECURSIVE accepted AS MATERIALIZED (
    SELECT request_id, inputs
    FROM {{align_model_inputs}}
    JOIN {{validate_request_domains}} AS checks USING (request_id)
    WHERE checks.accepted
),
splits AS MATERIALIZED (
    SELECT *
    FROM saved_model_nodes
    JOIN (SELECT feature, row_number() OVER (ORDER BY input_no) AS place FROM saved_model_inputs) USING (feature)
    WHERE feature <> 'leaf'
),
visited AS (
    SELECT request_id, tree_no, node_no FROM accepted, saved_model_nodes WHERE node_no = 0
    UNION ALL
    SELECT request_id, tree_no, if(inputs[place] < split_at, yes_node, no_node)
    FROM visited
    JOIN splits USING (tree_no, node_no)
    JOIN accepted USING (request_id)
),
scores AS (
    SELECT request_id, 1 / (1 + exp(-sum(leaf_value))) AS probability
    FROM visited
    JOIN saved_model_nodes USING (tree_no, node_no)
    WHERE feature = 'leaf'
    GROUP BY request_id
)
SELECT
    request_id,
    shipment_id,
    if(probability IS NULL, 'rejected', 'scored') AS status,
    probability,
    (probability >= 0.7)::INT AS decision,
    CASE
        WHEN probability > 0.8 THEN 'high'
        WHEN probability > 0.6 THEN 'medium'
        WHEN probability <= 0.6 THEN 'low'
    END AS band
FROM (SELECT DISTINCT request_id, shipment_id FROM scoring_requests)
LEFT JOIN scores USING (request_id)
