SELECT shipment_id, count(*) OVER same_shipment AS requests, request_id, probability, decision, band
FROM {{timed_answers}}
WHERE status = 'scored' AND shipment_id IS NOT NULL
WINDOW same_shipment AS (PARTITION BY shipment_id)
QUALIFY row_number() OVER (same_shipment ORDER BY submitted_at DESC NULLS LAST, request_id DESC) = 1
