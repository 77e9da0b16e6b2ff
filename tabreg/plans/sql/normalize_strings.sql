SELECT regexp_replace(lower(jobId), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS jobId, regexp_replace(lower(companyId), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS companyId, regexp_replace(lower(jobType), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS jobType,
       regexp_replace(lower(degree), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS degree, regexp_replace(lower(major), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS major, regexp_replace(lower(industry), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS industry,
       CAST(yearsExperience AS INTEGER) AS yearsExperience,
       CAST(milesFromMetropolis AS INTEGER) AS milesFromMetropolis
FROM job_postings
