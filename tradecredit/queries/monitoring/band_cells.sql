-- Every band in every period, also where it is empty.
SELECT p.*, count(r.customer_id) AS n_rows, count(bad_1m) AS labelled,
    count(*) FILTER (bad_1m = 1) AS bads
FROM (SELECT *, unnest([-1, 1, 2, 3]) AS band FROM monitored_periods) p
LEFT JOIN monitored_rows r ON r.period = p.period AND r.band_no = p.band
GROUP BY ALL
