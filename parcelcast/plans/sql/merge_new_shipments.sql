WITH latest AS (
    SELECT * EXCLUDE (file_name, line_no)
    FROM {{export_records}}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT DISTINCT *, 'kept' AS outcome
FROM shipments
WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT *, 'unchanged'
FROM (SELECT * FROM latest INTERSECT SELECT * FROM shipments)
UNION ALL
SELECT *, if(id IN (SELECT id FROM shipments), 'updated', 'inserted')
FROM (SELECT * FROM latest EXCEPT SELECT * FROM shipments)
