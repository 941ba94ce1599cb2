SELECT *
FROM {{prepare_training_features}}
ORDER BY id
LIMIT 5
