-- The values of the three derived features that are summarised.
SELECT column_name, cell
FROM {{prepare_training_features}}
UNPIVOT (cell FOR column_name IN (cost_to_weight, calls_to_purchases, cost_weight_discount))
