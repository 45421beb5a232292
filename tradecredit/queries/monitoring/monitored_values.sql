SELECT period, bad_1m, feature, value
FROM (
    SELECT period, bad_1m, share_10, share_20, share_30, share_50, overdue_pct,
        months_billed::DOUBLE AS months_billed, months_defaulted::DOUBLE AS months_defaulted,
        history_weight, exposure, payment_term, portfolio_score, score
    FROM monitored_rows
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (period, bad_1m))))
