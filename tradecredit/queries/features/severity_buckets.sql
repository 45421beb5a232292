SELECT *,
    list_max(list_filter([10, 20, 30, 50],
        lambda k: 100 * overdue_amount::DECIMAL(24, 2) >= k * total_amount::DECIMAL(24, 2)))
            AS bucket
FROM severity_profile
