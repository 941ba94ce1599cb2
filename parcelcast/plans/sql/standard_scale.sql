SELECT
    id,
    (care_calls - avg(care_calls) OVER ())
        / coalesce(nullif(stddev_pop(care_calls) OVER (), 0), 1) AS care_calls,
    (rating - avg(rating) OVER ())
        / coalesce(nullif(stddev_pop(rating) OVER (), 0), 1) AS rating,
    (cost - avg(cost) OVER ())
        / coalesce(nullif(stddev_pop(cost) OVER (), 0), 1) AS cost,
    (prior_purchases - avg(prior_purchases) OVER ())
        / coalesce(nullif(stddev_pop(prior_purchases) OVER (), 0), 1) AS prior_purchases,
    (discount - avg(discount) OVER ())
        / coalesce(nullif(stddev_pop(discount) OVER (), 0), 1) AS discount,
    (weight_g - avg(weight_g) OVER ())
        / coalesce(nullif(stddev_pop(weight_g) OVER (), 0), 1) AS weight_g
FROM {{drop_duplicate_shipments}}
