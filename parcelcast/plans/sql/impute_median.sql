SELECT
    id,
    coalesce(care_calls, median(care_calls) OVER ()) AS care_calls,
    coalesce(rating, median(rating) OVER ()) AS rating,
    coalesce(cost, median(cost) OVER ()) AS cost,
    coalesce(prior_purchases, median(prior_purchases) OVER ()) AS prior_purchases,
    coalesce(discount, median(discount) OVER ()) AS discount,
    coalesce(weight_g, median(weight_g) OVER ()) AS weight_g
FROM {{drop_duplicate_shipments}}
