SELECT *, if(month < DATE '2024-01-01', 'In-Time', 'Out-of-Time') AS fold
FROM monitoring_panel_job
WHERE month >= DATE '2022-01-01' AND bad_1m IS NOT NULL
