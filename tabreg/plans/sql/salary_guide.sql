WITH training AS (
  SELECT regexp_replace(lower(p.industry), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS industry,
    regexp_replace(lower(p.jobType), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS jobType,
    regexp_replace(lower(p.companyId), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS companyId, CAST(s.salary AS DOUBLE) AS label
  FROM job_postings AS p JOIN posting_salaries AS s ON p.jobId = s.jobId
  WHERE s.salary > 0 AND p.jobType IS NOT NULL AND p.degree IS NOT NULL AND p.major IS NOT NULL AND p.industry IS NOT NULL
)
SELECT industry, jobType, count(*) AS rows, count(DISTINCT companyId) AS employers,
  quantile_cont(label, 0.25) AS low, quantile_cont(label, 0.5) AS median, quantile_cont(label, 0.75) AS high
FROM training GROUP BY CUBE (industry, jobType) HAVING count(*) > 0
