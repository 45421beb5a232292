SELECT vintage, count(*) AS n_rows, count(*) FILTER (exposure = 0) AS zero_exposures,
    100 * avg((exposure = 0)::INTEGER) AS pct_zero
FROM reference_exposure
GROUP BY ROLLUP (vintage)
HAVING count(*) > 0
