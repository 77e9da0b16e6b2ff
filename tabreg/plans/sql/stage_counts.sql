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
), s AS (
  SELECT (('0x' || substr(md5('1990:' || jobId), 1, 8))::BIGINT % 100) < 90 AS is_training FROM t
)
SELECT 'postings_read' AS stage, CAST(count(*) AS BIGINT) AS rows FROM job_postings
UNION ALL SELECT 'postings_complete', CAST(count(*) AS BIGINT) FROM job_postings
  WHERE jobId IS NOT NULL AND jobType IS NOT NULL AND degree IS NOT NULL AND major IS NOT NULL AND industry IS NOT NULL
UNION ALL SELECT 'labels_read', CAST(count(*) AS BIGINT) FROM posting_salaries
UNION ALL SELECT 'labels_positive', CAST(count(*) AS BIGINT) FROM posting_salaries WHERE salary > 0
UNION ALL SELECT 'labelled', CAST(count(*) AS BIGINT) FROM s
UNION ALL SELECT 'training', CAST(count(*) AS BIGINT) FROM s WHERE is_training
UNION ALL SELECT 'holdout', CAST(count(*) AS BIGINT) FROM s WHERE NOT is_training
UNION ALL SELECT 'scoring_read', CAST(count(*) AS BIGINT) FROM open_postings
UNION ALL SELECT 'scoring_complete', CAST(count(*) AS BIGINT) FROM open_postings
  WHERE jobId IS NOT NULL AND jobType IS NOT NULL AND degree IS NOT NULL AND major IS NOT NULL AND industry IS NOT NULL
