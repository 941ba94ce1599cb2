WITH coded AS (
    SELECT importance, importance_code, gender, gender_code
    FROM {{labelled_shipments}}
    JOIN {{prepare_training_features}} USING (id)
)
SELECT DISTINCT
    request_id,
    care_calls,
    rating,
    cost,
    prior_purchases,
    discount,
    weight_g,
    importance_code,
    gender_code,
    (warehouse_block IS NOT DISTINCT FROM 'B')::INT AS block_b,
    (warehouse_block IS NOT DISTINCT FROM 'C')::INT AS block_c,
    (warehouse_block IS NOT DISTINCT FROM 'D')::INT AS block_d,
    (warehouse_block IS NOT DISTINCT FROM 'F')::INT AS block_f,
    (shipment_mode IS NOT DISTINCT FROM 'Road')::INT AS mode_road,
    (shipment_mode IS NOT DISTINCT FROM 'Ship')::INT AS mode_ship,
    cost / weight_g AS cost_to_weight,
    cost::DOUBLE * weight_g AS cost_x_weight,
    discount / cost AS discount_ratio,
    care_calls / (prior_purchases + 1) AS calls_to_purchases,
    cost_to_weight * (discount + 1) AS cost_weight_discount
FROM scoring_requests
JOIN {{validate_request_domains}} USING (request_id)
JOIN (SELECT DISTINCT importance, importance_code FROM coded) USING (importance)
JOIN (SELECT DISTINCT gender, gender_code FROM coded) USING (gender)
WHERE accepted
