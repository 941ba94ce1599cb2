SELECT
    request_id,
    coalesce(
        avg(label) FILTER (distance = 0), sum(label / nullif(distance, 0)) / sum(1 / nullif(distance, 0))
    ) AS probability,
    (round(probability, 9) > 0.5)::INT AS prediction,
    (count(*) FILTER (distance = 0))::INT AS exact_matches
FROM {{request_neighbours}}
WHERE place <= 7
GROUP BY request_id
