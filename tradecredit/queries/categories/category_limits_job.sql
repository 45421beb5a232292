SELECT * FROM category_backfill_job WHERE month = date_trunc('month', $as_of)
