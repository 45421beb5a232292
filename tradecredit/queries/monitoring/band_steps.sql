SELECT p.period, p.month, all_rows, r.band_no AS current_band, before.band_no AS previous_band
FROM monitored_periods p
JOIN monitored_rows r ON r.period = p.period
LEFT JOIN monitored_rows before ON before.customer_id = r.customer_id
AND before.month = previous_month
WHERE p.period <> 'Train'
