WITH minority AS (
    SELECT *
    FROM {{prepare_training_features}}
    QUALIFY label = (avg(label) OVER () < 0.5)::INT
),
pairs AS (
    SELECT
        a.id,
        b.id AS neighbour_id,
        (a.care_calls - b.care_calls) * (a.care_calls - b.care_calls)
            + (a.rating - b.rating) * (a.rating - b.rating)
            + (a.cost - b.cost) * (a.cost - b.cost)
            + (a.prior_purchases - b.prior_purchases) * (a.prior_purchases - b.prior_purchases)
            + (a.discount - b.discount) * (a.discount - b.discount)
            + (a.weight_g - b.weight_g) * (a.weight_g - b.weight_g)
            + (a.importance_code - b.importance_code) * (a.importance_code - b.importance_code)
            + (a.gender_code - b.gender_code) * (a.gender_code - b.gender_code)
            + (a.block_b - b.block_b) * (a.block_b - b.block_b)
            + (a.block_c - b.block_c) * (a.block_c - b.block_c)
            + (a.block_d - b.block_d) * (a.block_d - b.block_d)
            + (a.block_f - b.block_f) * (a.block_f - b.block_f)
            + (a.mode_road - b.mode_road) * (a.mode_road - b.mode_road)
            + (a.mode_ship - b.mode_ship) * (a.mode_ship - b.mode_ship)
            + (a.cost_to_weight - b.cost_to_weight) * (a.cost_to_weight - b.cost_to_weight)
            + (a.cost_x_weight - b.cost_x_weight) * (a.cost_x_weight - b.cost_x_weight)
            + (a.discount_ratio - b.discount_ratio) * (a.discount_ratio - b.discount_ratio)
            + (a.calls_to_purchases - b.calls_to_purchases) * (a.calls_to_purchases - b.calls_to_purchases)
            + (a.cost_weight_discount - b.cost_weight_discount) * (a.cost_weight_discount - b.cost_weight_discount)
            AS squared
    FROM minority AS a
    JOIN minority AS b ON a.id <> b.id
),
nearest AS (
    SELECT id, min({'nearness': round(squared, 6), 'id': neighbour_id, 'distance': sqrt(squared)}, 5) AS found
    FROM pairs
    GROUP BY id
)
SELECT id, place::INT AS place, neighbour.id AS neighbour_id, neighbour.distance
FROM (SELECT id, generate_subscripts(found, 1) AS place, unnest(found) AS neighbour FROM nearest)
