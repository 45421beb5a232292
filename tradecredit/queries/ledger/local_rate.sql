SELECT max(rate)::DECIMAL(18, 8) AS rate
FROM daily_fx_rates
WHERE currency = 'CLP' AND rate_date = $as_of
