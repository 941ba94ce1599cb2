SELECT DISTINCT *
FROM shipments
