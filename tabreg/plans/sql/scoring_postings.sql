SELECT jobId, companyId, jobType, degree, major, industry,
       CAST(yearsExperience AS INTEGER) AS yearsExperience,
       CAST(milesFromMetropolis AS INTEGER) AS milesFromMetropolis
FROM open_postings
WHERE jobId IS NOT NULL AND jobType IS NOT NULL AND degree IS NOT NULL
  AND major IS NOT NULL AND industry IS NOT NULL
