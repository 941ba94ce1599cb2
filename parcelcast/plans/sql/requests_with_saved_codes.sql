-- One copy of each request with its saved codes, which are null for unknown values.
SELECT DISTINCT
    *,
    (SELECT code FROM saved_encoders WHERE column_name = 'importance' AND category = importance) AS importance_code,
    (SELECT code FROM saved_encoders WHERE column_name = 'gender' AND category = gender) AS gender_code
FROM scoring_requests
