SELECT id, column_name, observed, side
FROM {{fenced_measure_values}}
WHERE side IS NOT NULL
