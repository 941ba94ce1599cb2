WITH features AS {{serving_features}},
cells AS (
    SELECT *
    FROM features
    UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (request_id))))
),
wanted AS (
    SELECT request_id, feature, input_no FROM features, saved_model_inputs
)
SELECT request_id, list(coalesce(cell, 0) ORDER BY input_no) AS inputs
FROM wanted
LEFT JOIN cells USING (request_id, feature)
GROUP BY request_id
