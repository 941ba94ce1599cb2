-- Every non-null measure of every shipment.
SELECT id, label, column_name, observed
FROM (SELECT DISTINCT * FROM shipments)
UNPIVOT (observed FOR column_name IN (care_calls, rating, cost, prior_purchases, discount, weight_g))
