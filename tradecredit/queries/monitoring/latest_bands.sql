SELECT * FROM band_metrics WHERE period <> 'Train' QUALIFY rank() OVER (ORDER BY month DESC) = 1
