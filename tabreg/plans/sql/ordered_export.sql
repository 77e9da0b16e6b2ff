SELECT CAST(row_number() OVER (ORDER BY jobId) - 1 AS BIGINT) AS position, jobId AS JobId
FROM open_postings
WHERE jobId IS NOT NULL AND jobType IS NOT NULL AND degree IS NOT NULL AND major IS NOT NULL AND industry IS NOT NULL
