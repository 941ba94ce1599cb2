SELECT *
FROM shipments
ORDER BY id
LIMIT 5
