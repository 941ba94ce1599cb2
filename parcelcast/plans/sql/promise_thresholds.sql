WITH cutoffs AS (
    SELECT DISTINCT
        model,
        probability AS threshold,
        count(*) FILTER (label = 1) OVER falling AS tp,
        count(*) FILTER (label = 0) OVER falling AS fp,
        count(*) FILTER (label = 1) OVER (PARTITION BY model) AS positives
    FROM {{logged_predictions}}
    WINDOW falling AS (PARTITION BY model ORDER BY probability DESC)
)
SELECT model, precision_pct, threshold, tp, fp, tp / (tp + fp) AS precision, tp / positives AS recall
FROM (SELECT *, unnest([80, 90, 95, 99]) AS precision_pct FROM cutoffs)
WHERE 100 * tp >= precision_pct * (tp + fp)
QUALIFY threshold = min(threshold) OVER (PARTITION BY model, precision_pct)
