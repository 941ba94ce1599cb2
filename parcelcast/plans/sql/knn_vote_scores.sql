SELECT
    request_id,
    avg(label) AS probability,
    (probability > 0.5)::INT AS prediction,
    arg_max(distance, place) AS radius
FROM {{request_neighbours}}
GROUP BY request_id
