-- Every amount that some query converts, in USD. Rates are whole numbers of 1e-10 here, and values
-- are cut off at a tenth of a cent before they are rounded.
WITH by_day AS (
    SELECT currency, billing_date AS day, amount FROM installments
    UNION
    SELECT currency, approved_date, amount FROM sales_orders
), by_quote AS (
    SELECT DISTINCT currency, invoice_date AS day, amount FROM sales_orders
), rated AS (
    SELECT 'daily' AS basis, a.*, r.rate
    FROM by_day a
    LEFT JOIN daily_fx_rates r
        ON r.currency = replace(a.currency, 'REAL', 'BRL') AND r.rate_date = a.day
    UNION ALL
    SELECT 'quote', a.*, first(q.rate ORDER BY q.valid_from DESC, q.rate DESC)
    FROM by_quote a
    LEFT JOIN fx_quotes_clean q
        ON q.currency = replace(a.currency, 'REAL', 'BRL')
        AND q.problem IS NULL AND a.day BETWEEN q.valid_from AND q.valid_to
    GROUP BY ALL
), scaled AS (
    SELECT *, (amount::DECIMAL(30, 2) * 1000)::HUGEINT AS mills,
        round(coalesce(rate, if(currency = 'CNY', 7, NULL)) * 1e10)::HUGEINT AS units
    FROM rated
    WHERE currency IN ('EUR', 'AUD', 'CNY', 'AED', 'ARS', 'REAL')
)
SELECT basis, currency, day, amount, rate IS NULL AS fx_missing,
    round(0.001 * if(currency IN ('EUR', 'AUD'),
        mills * units // 10000000000, mills * 10000000000 // units)::DECIMAL(30), 2) AS usd
FROM scaled
