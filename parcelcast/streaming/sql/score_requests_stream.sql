-- Once everything has arrived, the stream has built what the batch job returns.
SELECT *
FROM {{score_requests_batch}}
