-- The answer to each request, with the time at which it was submitted.
SELECT *
FROM {{score_requests_batch}}
JOIN (SELECT DISTINCT request_id, submitted_at FROM scoring_requests) USING (request_id)
