SELECT unnest(generate_series(DATE '2020-01-01', $as_of, INTERVAL 1 MONTH))::DATE AS month
