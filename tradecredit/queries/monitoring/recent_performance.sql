SELECT period, month, ks, auc, gini, psi_baseline, psi_baseline_class, bad_rate
FROM model_monitoring_job
WHERE period <> 'Train'
QUALIFY rank() OVER (ORDER BY month DESC) <= 24
