WITH training AS (
  SELECT regexp_replace(lower(p.industry), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS industry,
    regexp_replace(lower(p.jobType), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS jobType,
    regexp_replace(lower(p.degree), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS degree,
    p.yearsExperience AS years, p.milesFromMetropolis AS miles, CAST(s.salary AS DOUBLE) AS label
  FROM job_postings AS p JOIN posting_salaries AS s ON p.jobId = s.jobId
  WHERE s.salary > 0 AND p.jobType IS NOT NULL AND p.degree IS NOT NULL AND p.major IS NOT NULL AND p.industry IS NOT NULL
), postings AS (
  SELECT row_number() OVER () AS id, jobId, regexp_replace(lower(industry), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS industry,
    regexp_replace(lower(jobType), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS jobType,
    regexp_replace(lower(degree), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS degree, yearsExperience, milesFromMetropolis
  FROM open_postings
  WHERE jobId IS NOT NULL AND jobType IS NOT NULL AND degree IS NOT NULL AND major IS NOT NULL AND industry IS NOT NULL
)
SELECT any_value(p.jobId) AS JobId, count(t.label) AS comparables, quantile_cont(t.label, 0.25) AS low,
  quantile_cont(t.label, 0.5) AS median, quantile_cont(t.label, 0.75) AS high
FROM postings AS p LEFT JOIN training AS t ON p.industry = t.industry AND p.jobType = t.jobType AND p.degree = t.degree
  AND abs(p.yearsExperience - t.years) <= 2 AND abs(p.milesFromMetropolis - t.miles) <= 10
GROUP BY p.id
