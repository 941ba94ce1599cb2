WITH encoded AS (
    SELECT
        id,
        coalesce(care_calls, 0) AS care_calls,
        coalesce(rating, 0) AS rating,
        coalesce(cost, 0) AS cost,
        coalesce(prior_purchases, 0) AS prior_purchases,
        coalesce(discount, 0) AS discount,
        coalesce(weight_g, 0) AS weight_g,
        (dense_rank() OVER (ORDER BY importance NULLS LAST) - 1)::INT AS importance_code,
        (dense_rank() OVER (ORDER BY gender NULLS LAST) - 1)::INT AS gender_code,
        (warehouse_block IS NOT DISTINCT FROM 'B')::INT AS block_b,
        (warehouse_block IS NOT DISTINCT FROM 'C')::INT AS block_c,
        (warehouse_block IS NOT DISTINCT FROM 'D')::INT AS block_d,
        (warehouse_block IS NOT DISTINCT FROM 'F')::INT AS block_f,
        (shipment_mode IS NOT DISTINCT FROM 'Road')::INT AS mode_road,
        (shipment_mode IS NOT DISTINCT FROM 'Ship')::INT AS mode_ship,
        raw.cost / nullif(raw.weight_g, 0) AS per_gram,
        coalesce(raw.care_calls, 0) / nullif(coalesce(raw.prior_purchases, 0)::DOUBLE + 1, 0) AS per_purchase,
        label
    FROM {{labelled_shipments}} AS raw
)
SELECT
    * EXCLUDE (per_gram, per_purchase, label),
    coalesce(per_gram, median(per_gram) OVER (), 0) AS cost_to_weight,
    cost::DOUBLE * weight_g AS cost_x_weight,
    coalesce(discount / nullif(cost, 0), 0) AS discount_ratio,
    coalesce(per_purchase, median(per_purchase) OVER (), 0) AS calls_to_purchases,
    cost_to_weight * (discount::DOUBLE + 1) AS cost_weight_discount,
    label
FROM encoded
