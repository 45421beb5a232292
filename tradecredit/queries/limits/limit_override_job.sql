SELECT d.customer_id, d.month, d.final_limit AS model_limit,
    if(o.override_id IS NULL, d.final_limit, o.limit_usd::DOUBLE) AS final_limit,
    if(o.override_id IS NULL, d.final_limit_local,
        round(o.limit_usd::DECIMAL(20, 2) * (SELECT rate FROM local_rate), 4)::DOUBLE)
        AS final_limit_local,
    o.override_id, o.approver, o.reason,
    o.override_id IS NOT NULL AND o.limit_usd::DOUBLE IS DISTINCT FROM d.final_limit AS changed
FROM final_limits_job d
LEFT JOIN limit_overrides o
    ON o.customer_id = d.customer_id AND o.limit_usd >= 0 AND trim(o.approver, ' ') != ''
    AND date_trunc('month', o.first_month) <= d.month AND coalesce(o.last_month, d.month) >= d.month
QUALIFY row_number() OVER (
    PARTITION BY d.customer_id, d.month ORDER BY o.approved_at DESC NULLS LAST, o.override_id DESC
) = 1
