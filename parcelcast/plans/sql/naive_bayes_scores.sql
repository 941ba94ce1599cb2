WITH cells AS (
    SELECT *
    FROM {{fitted_request_features}}
    UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (request_id))))
),
weights AS (
    SELECT
        request_id,
        label,
        ln(prior) - sum(ln(2 * pi() * variance) + pow(cell - mean, 2) / variance) / 2 AS log_weight
    FROM cells
    JOIN {{naive_bayes_fit}} USING (feature)
    GROUP BY request_id, label, prior
)
SELECT
    request_id,
    1 / (1 + exp(least(sum(if(label = 0, log_weight, -log_weight)), 700))) AS probability,
    (probability > 0.5)::INT AS prediction
FROM weights
GROUP BY request_id
