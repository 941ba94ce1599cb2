SELECT
    decision,
    band,
    count(*) AS requests,
    avg(probability) AS mean_probability,
    count(label) AS with_outcome,
    count(*) FILTER (label = 1) AS on_time,
    avg((label = decision)::INT) AS accuracy
FROM {{score_requests_batch}}
LEFT JOIN {{labelled_shipments}} ON id = shipment_id
WHERE status = 'scored'
GROUP BY decision, band
