SELECT
    shipment_id,
    model,
    if(isfinite(probability), probability, NULL) AS probability_or_null,
    if(isfinite(margin), margin, NULL) AS margin_or_null,
    if(isfinite(probability), probability, 0) AS probability_or_zero,
    if(isfinite(margin), margin, 0) AS margin_or_zero
FROM model_scores
