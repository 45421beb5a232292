SELECT period, month, psi_baseline, psi_baseline_class, psi_rolling, psi_rolling_class, bad_rate,
    pct_low, pct_medium, pct_high
FROM model_monitoring_job
