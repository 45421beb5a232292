SELECT * FROM earlier_category_backfill_job
UNION ALL
SELECT * FROM category_backfill_job WHERE month > $earlier_run
