-- Runs, failures and failures since the last clean run of each job.
WITH runs AS (
    SELECT tenant, lower(job) AS job, created_at, log_id,
           coalesce(regexp_matches(lower(output), 'erro|falha'), false) AS bad
    FROM run_logs),
numbered AS (SELECT *, row_number() OVER (PARTITION BY tenant, job ORDER BY created_at, log_id) AS n FROM runs),
clean AS (SELECT tenant, job, max(n) AS n FROM numbered WHERE NOT bad GROUP BY ALL)
SELECT r.tenant, r.job, count(*) AS runs, count(*) FILTER (WHERE bad) AS failed, max(created_at) AS last_run,
       max(created_at) FILTER (WHERE NOT bad) AS last_clean,
       count(*) FILTER (WHERE bad AND r.n > coalesce(c.n, 0)) AS failing
FROM numbered r LEFT JOIN clean c ON c.tenant = r.tenant AND c.job = r.job GROUP BY r.tenant, r.job
