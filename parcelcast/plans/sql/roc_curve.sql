WITH levels AS (
    SELECT model, probability, count(*) FILTER (label = 1) AS ones, count(*) FILTER (label = 0) AS zeros
    FROM {{logged_predictions}}
    GROUP BY model, probability
),
kept AS (
    SELECT model, probability AS threshold, sum(ones) OVER falling AS tp, sum(zeros) OVER falling AS fp
    FROM levels
    WINDOW falling AS (PARTITION BY model ORDER BY probability DESC)
    QUALIFY row_number() OVER falling = 1 OR [ones, zeros] IS DISTINCT FROM lead([ones, zeros]) OVER falling
    UNION ALL
    SELECT DISTINCT model, NULL, 0, 0 FROM levels
)
SELECT
    model,
    row_number() OVER (same_model ORDER BY tp + fp) - 1 AS point_no,
    threshold,
    tp::BIGINT AS tp,
    fp::BIGINT AS fp,
    tp / nullif(max(tp) OVER same_model, 0) AS tpr,
    fp / nullif(max(fp) OVER same_model, 0) AS fpr
FROM kept
WINDOW same_model AS (PARTITION BY model)
QUALIFY tpr IS NOT NULL AND fpr IS NOT NULL
