WITH checked AS (
    SELECT DISTINCT
        request_id,
        concat_ws(
            ',',
            if(warehouse_block IN ('A', 'B', 'C', 'D', 'F'), NULL, 'warehouse_block'),
            if(shipment_mode IN ('Flight', 'Road', 'Ship'), NULL, 'shipment_mode'),
            if(care_calls BETWEEN 2 AND 7, NULL, 'care_calls'),
            if(rating BETWEEN 1 AND 5, NULL, 'rating'),
            if(cost BETWEEN 90 AND 320, NULL, 'cost'),
            if(prior_purchases BETWEEN 2 AND 10, NULL, 'prior_purchases'),
            if(importance IN ('low', 'medium', 'high'), NULL, 'importance'),
            if(gender IN ('M', 'F'), NULL, 'gender'),
            if(discount BETWEEN 1 AND 65, NULL, 'discount'),
            if(weight_g BETWEEN 1000 AND 8000, NULL, 'weight_g')
        ) AS faults
    FROM scoring_requests
)
SELECT request_id, faults = '' AS accepted, faults
FROM checked
