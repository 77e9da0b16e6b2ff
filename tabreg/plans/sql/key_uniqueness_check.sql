WITH rows_ AS (
  SELECT 'job_postings' AS table_name, jobId,
         hash(jobId, companyId, jobType, degree, major, industry, yearsExperience, milesFromMetropolis) AS h
  FROM job_postings
  UNION ALL
  SELECT 'posting_salaries', jobId, hash(jobId, salary) FROM posting_salaries
  UNION ALL
  SELECT 'open_postings', jobId,
         hash(jobId, companyId, jobType, degree, major, industry, yearsExperience, milesFromMetropolis)
  FROM open_postings
)
SELECT table_name, jobId, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT h) AS BIGINT) AS distinct_rows
FROM rows_ WHERE jobId IS NOT NULL
GROUP BY table_name, jobId
HAVING count(*) >= 2
