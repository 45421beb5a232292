SELECT * FROM earlier_top_categories
UNION ALL
SELECT * FROM top_categories WHERE month > $earlier_run
