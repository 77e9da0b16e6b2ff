SELECT source, jobId,
       CASE WHEN jobId IS NULL THEN 'jobId' WHEN jobType IS NULL THEN 'jobType'
            WHEN degree IS NULL THEN 'degree' WHEN major IS NULL THEN 'major'
            ELSE 'industry' END AS missing_field,
       CAST((jobId IS NULL)::INTEGER + (jobType IS NULL)::INTEGER + (degree IS NULL)::INTEGER
            + (major IS NULL)::INTEGER + (industry IS NULL)::INTEGER AS INTEGER) AS missing_count
FROM (SELECT 'labelled' AS source, * FROM job_postings
      UNION ALL SELECT 'open' AS source, * FROM open_postings) AS p
WHERE jobId IS NULL OR jobType IS NULL OR degree IS NULL OR major IS NULL OR industry IS NULL
