SELECT month, count(*) AS n_rows,
    count(*) FILTER (bad_1m = 1) AS bads_1m, count(*) FILTER (bad_1m = 0) AS goods_1m,
    count(*) - count(bad_1m) AS unlabelled_1m,
    count(*) FILTER (bad_6m = 1) AS bads_6m, count(*) FILTER (bad_6m = 0) AS goods_6m,
    count(*) - count(bad_6m) AS unlabelled_6m,
    avg(overdue_ratio_1m) AS avg_ratio_1m, sum(billed_1m) AS total_billed_1m
FROM default_labels_job
GROUP BY month
