SELECT
    request_id,
    if(importance_code IS NULL, 'importance', 'gender') AS column_name,
    if(importance_code IS NULL, importance, gender) AS category
FROM {{requests_with_saved_codes}}
WHERE importance_code IS NULL OR gender_code IS NULL
