SELECT jobId, CAST(salary AS BIGINT) AS salary FROM posting_salaries WHERE salary > 0
