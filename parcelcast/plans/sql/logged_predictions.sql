-- The logged scores that can be evaluated, with the prediction that they imply.
SELECT *, (probability > 0.5)::INT AS prediction
FROM model_scores
WHERE label IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1
