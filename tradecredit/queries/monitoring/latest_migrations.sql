SELECT * FROM band_migrations QUALIFY rank() OVER (ORDER BY month DESC) = 1
