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
)
SELECT t.*,
       CASE WHEN (('0x' || substr(md5('1990:' || jobId), 1, 8))::BIGINT % 100) < 90 THEN 'training' ELSE 'holdout' END AS side,
       CASE WHEN (('0x' || substr(md5('1990:' || jobId), 1, 8))::BIGINT % 100) < 90 THEN
            CASE WHEN (('0x' || substr(md5('1991:' || jobId), 1, 8))::BIGINT % 100) < 75 THEN 'fit' ELSE 'validation' END END AS fit_side
FROM t
