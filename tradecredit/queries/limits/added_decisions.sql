-- The export decisions as two runs added them: the second adds only the months after the first's.
SELECT *, $earlier_run AS run_date FROM earlier_credit_decisions_job
UNION ALL
SELECT *, $as_of FROM credit_decisions_job
WHERE month > (SELECT coalesce(max(month), DATE '0001-01-01') FROM earlier_credit_decisions_job)
