SELECT *,
    coalesce(if(paid_date IS NULL, $as_of - baseline_date, paid_date - baseline_date) > 7, false)
        AS is_overdue
FROM ledger_cents
WHERE opened_date IS NOT NULL AND amount > 0
