SELECT variable, bin_no, category, lower_edge, upper_edge, is_missing, count(*) AS n_rows
FROM binned_sample
GROUP BY ALL
