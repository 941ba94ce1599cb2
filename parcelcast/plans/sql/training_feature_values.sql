-- Every feature value of every training row.
SELECT id, label, feature, cell::DOUBLE AS cell
FROM {{prepare_training_features}}
UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (id, label))))
