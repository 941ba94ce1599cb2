SELECT
    request_id,
    coalesce(care_calls, 0) AS care_calls,
    coalesce(rating, 0) AS rating,
    coalesce(cost, 0) AS cost,
    coalesce(prior_purchases, 0) AS prior_purchases,
    coalesce(discount, 0) AS discount,
    coalesce(weight_g, 0) AS weight_g,
    (6 - list_count([care_calls, rating, cost, prior_purchases, discount, weight_g]))::INT AS filled
FROM (SELECT DISTINCT * FROM scoring_requests)
