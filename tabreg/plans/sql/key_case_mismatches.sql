SELECT c.jobId AS posting_jobId, p.jobId AS label_jobId, regexp_replace(lower(c.jobId), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS normalized_jobId,
       CAST(p.salary AS BIGINT) AS salary
FROM job_postings AS c
JOIN posting_salaries AS p ON regexp_replace(lower(c.jobId), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = regexp_replace(lower(p.jobId), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AND c.jobId <> p.jobId
WHERE c.jobId IS NOT NULL AND c.jobType IS NOT NULL AND c.degree IS NOT NULL AND c.major IS NOT NULL
  AND c.industry IS NOT NULL AND p.salary > 0
