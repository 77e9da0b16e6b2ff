SELECT p.jobId, p.companyId, p.jobType, p.degree, p.major, p.industry,
       CAST(p.yearsExperience AS INTEGER) AS yearsExperience,
       CAST(p.milesFromMetropolis AS INTEGER) AS milesFromMetropolis,
       CAST(s.salary AS BIGINT) AS salary
FROM job_postings AS p
JOIN posting_salaries AS s ON p.jobId = s.jobId
WHERE p.jobId IS NOT NULL AND p.jobType IS NOT NULL AND p.degree IS NOT NULL
  AND p.major IS NOT NULL AND p.industry IS NOT NULL AND s.salary > 0
