-- One copy of each shipment whose outcome is known.
SELECT DISTINCT *
FROM shipments
WHERE label IN (0, 1)
