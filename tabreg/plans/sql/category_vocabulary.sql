WITH t AS (
  SELECT regexp_replace(lower(p.jobId), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS jobId, regexp_replace(lower(p.companyId), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS companyId, regexp_replace(lower(p.jobType), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS jobType,
         regexp_replace(lower(p.degree), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS degree, regexp_replace(lower(p.major), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS major, regexp_replace(lower(p.industry), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS industry,
         CAST(p.yearsExperience AS DOUBLE) AS yearsExperience,
         CAST(p.milesFromMetropolis AS DOUBLE) AS milesFromMetropolis,
         CAST(s.salary AS DOUBLE) AS label
  FROM job_postings AS p
  JOIN posting_salaries AS s ON p.jobId = s.jobId
  WHERE p.jobId IS NOT NULL AND p.jobType IS NOT NULL AND p.degree IS NOT NULL
    AND p.major IS NOT NULL AND p.industry IS NOT NULL AND s.salary > 0
), training AS (
  SELECT * FROM t WHERE (('0x' || substr(md5('1990:' || jobId), 1, 8))::BIGINT % 100) < 90
), pairs AS (
  SELECT 'companyId' AS "column", companyId AS value FROM training
  UNION ALL SELECT 'jobType', jobType FROM training
  UNION ALL SELECT 'degree', degree FROM training
  UNION ALL SELECT 'major', major FROM training
  UNION ALL SELECT 'industry', industry FROM training
), counts AS (
  SELECT "column", value, CAST(count(*) AS BIGINT) AS rows FROM pairs WHERE value IS NOT NULL GROUP BY ALL
)
SELECT "column", value, rows,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value ASC) - 1 AS INTEGER) AS rank
FROM counts
