SELECT
    id,
    importance,
    (dense_rank() OVER (ORDER BY importance NULLS LAST) - 1)::INT AS importance_code,
    gender,
    (dense_rank() OVER (ORDER BY gender NULLS LAST) - 1)::INT AS gender_code
FROM {{drop_duplicate_shipments}}
