WITH scaled AS (
    SELECT
        request_id,
        (SELECT (care_calls - center) / spread FROM saved_scaler WHERE column_name = 'care_calls')
            AS care_calls,
        (SELECT (rating - center) / spread FROM saved_scaler WHERE column_name = 'rating')
            AS rating,
        (SELECT (cost - center) / spread FROM saved_scaler WHERE column_name = 'cost')
            AS cost,
        (SELECT (prior_purchases - center) / spread FROM saved_scaler WHERE column_name = 'prior_purchases')
            AS prior_purchases,
        (SELECT (discount - center) / spread FROM saved_scaler WHERE column_name = 'discount')
            AS discount,
        (SELECT (weight_g - center) / spread FROM saved_scaler WHERE column_name = 'weight_g')
            AS weight_g,
        importance_code,
        gender_code,
        (warehouse_block IS NOT DISTINCT FROM 'B')::INT AS block_b,
        (warehouse_block IS NOT DISTINCT FROM 'C')::INT AS block_c,
        (warehouse_block IS NOT DISTINCT FROM 'D')::INT AS block_d,
        (warehouse_block IS NOT DISTINCT FROM 'F')::INT AS block_f,
        (shipment_mode IS NOT DISTINCT FROM 'Road')::INT AS mode_road,
        (shipment_mode IS NOT DISTINCT FROM 'Ship')::INT AS mode_ship
    FROM {{requests_with_saved_codes}}
    WHERE importance_code IS NOT NULL AND gender_code IS NOT NULL
),
derived AS (
    SELECT
        *,
        cost / nullif(weight_g + 1, 0) AS cost_to_weight,
        cost * weight_g AS cost_x_weight,
        discount / nullif(cost + 1, 0) AS discount_ratio,
        care_calls / nullif(prior_purchases + 1, 0) AS calls_to_purchases,
        cost_to_weight * (discount + 1) AS cost_weight_discount
    FROM scaled
)
SELECT coalesce(COLUMNS(*), 0)
FROM derived
