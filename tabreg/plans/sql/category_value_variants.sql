WITH labelled AS (
  SELECT * FROM job_postings
  WHERE jobId IS NOT NULL AND jobType IS NOT NULL AND degree IS NOT NULL AND major IS NOT NULL AND industry IS NOT NULL
), open_ AS (
  SELECT * FROM open_postings
  WHERE jobId IS NOT NULL AND jobType IS NOT NULL AND degree IS NOT NULL AND major IS NOT NULL AND industry IS NOT NULL
), sides AS (
  SELECT 0 AS side, * FROM labelled UNION ALL SELECT 1 AS side, * FROM open_
), pairs AS (
  SELECT side, 'companyId' AS "column", companyId AS value FROM sides
  UNION ALL SELECT side, 'jobType', jobType FROM sides
  UNION ALL SELECT side, 'degree', degree FROM sides
  UNION ALL SELECT side, 'major', major FROM sides
  UNION ALL SELECT side, 'industry', industry FROM sides
)
SELECT "column", value AS raw_value, regexp_replace(lower(value), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS normalized_value,
       CAST(count(*) FILTER (WHERE side = 0) AS BIGINT) AS labelled_rows,
       CAST(count(*) FILTER (WHERE side = 1) AS BIGINT) AS open_rows
FROM pairs WHERE value IS NOT NULL
GROUP BY "column", value
