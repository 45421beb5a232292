WITH volumes AS (
    SELECT month, category, count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_id) AS customer_count, sum(usd) AS total,
        (100 * sum(usd))::HUGEINT AS cents
    FROM trailing_sales
    WHERE months_before <= 3
    GROUP BY ALL
)
SELECT month, category, order_count, customer_count, total::DOUBLE AS total_usd,
    ((100000 * cents // nullif(sum(cents) OVER (PARTITION BY month), 0) + 5) // 10) / 1e4
        AS share_of_total,
    0.03::DOUBLE AS limit_rate, round(total * 0.03, 2)::DOUBLE AS ceiling_usd
FROM volumes
