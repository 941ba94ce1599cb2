SELECT id, warehouse_block, shipment_mode, importance, gender
FROM shipments
