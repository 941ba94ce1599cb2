SELECT
    shipment_id,
    model,
    probability,
    (probability >= 0.7)::INT AS decision,
    CASE
        WHEN probability > 0.8 THEN 'high'
        WHEN probability > 0.6 THEN 'medium'
        WHEN probability <= 0.6 THEN 'low'
    END AS band
FROM model_scores
WHERE isfinite(probability) AND probability BETWEEN 0 AND 1
