SELECT period, month, customers, bad_rate IS NULL AS lacks_labels, ks IS NULL AS lacks_ks,
    auc IS NULL AS lacks_auc, billed_usd IS NULL AS lacks_billing,
    avg_limit IS NULL AS lacks_limits,
    psi_rolling IS NULL AS lacks_rolling_psi
FROM model_monitoring_job
