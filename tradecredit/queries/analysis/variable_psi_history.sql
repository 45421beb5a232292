WITH shares AS (
    SELECT variable, bin_no, month,
        if(h.n_rows = 0, 0.0001, h.n_rows / sum(h.n_rows) OVER in_month) AS share
    FROM bin_history h
    JOIN variable_bins USING (variable, bin_no)
    WHERE NOT is_missing
    WINDOW in_month AS (PARTITION BY variable, month)
    QUALIFY sum(h.n_rows) OVER in_month > 0
), compared AS (
    SELECT *, first(share) OVER (PARTITION BY variable, bin_no ORDER BY month) AS baseline
    FROM shares
)
SELECT variable, month, sum((share - baseline) * ln(share / baseline)) AS psi
FROM compared
GROUP BY variable, month
QUALIFY count(*) OVER (PARTITION BY variable) > 1
