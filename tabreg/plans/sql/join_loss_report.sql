WITH complete AS (
  SELECT * FROM job_postings
  WHERE jobId IS NOT NULL AND jobType IS NOT NULL AND degree IS NOT NULL AND major IS NOT NULL AND industry IS NOT NULL
), positive AS (
  SELECT * FROM posting_salaries WHERE salary > 0
), pairs AS (
  SELECT c.jobId FROM complete AS c JOIN positive AS p ON c.jobId = p.jobId
)
SELECT 'posting_incomplete' AS reason, CAST((SELECT count(*) FROM job_postings) - (SELECT count(*) FROM complete) AS BIGINT) AS rows
UNION ALL SELECT 'label_not_positive', CAST((SELECT count(*) FROM posting_salaries) - (SELECT count(*) FROM positive) AS BIGINT)
UNION ALL SELECT 'posting_without_label', CAST(count(*) AS BIGINT) FROM complete AS c
  WHERE NOT EXISTS (SELECT 1 FROM positive AS p WHERE p.jobId = c.jobId)
UNION ALL SELECT 'label_without_posting', CAST(count(*) AS BIGINT) FROM positive AS p
  WHERE NOT EXISTS (SELECT 1 FROM complete AS c WHERE c.jobId = p.jobId)
UNION ALL SELECT 'extra_from_duplicates', CAST((SELECT count(*) FROM pairs)
  - (SELECT count(*) FROM complete AS c WHERE EXISTS (SELECT 1 FROM positive AS p WHERE p.jobId = c.jobId)) AS BIGINT)
