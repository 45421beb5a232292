WITH wanted AS (
    SELECT from_currency AS currency, valid_from, valid_to,
        trim(replace(replace(rate_text, '/', ''), ',', '.'), ' ') AS digits
    FROM fx_quotes
    WHERE to_currency = 'USD' AND (
        from_currency = 'EUR' AND rate_type = 'EURX'
        OR from_currency IN ('AUD', 'CNY', 'AED', 'ARS', 'BRL') AND rate_type = 'B'
        OR from_currency = 'CLP')
)
SELECT currency, valid_from, valid_to,
    CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        THEN try_cast(digits AS DOUBLE) END AS rate,
    CASE WHEN rate IS NULL OR rate <= 0 THEN 'bad_rate'
        WHEN valid_from IS NULL OR valid_to IS NULL OR valid_from > valid_to THEN 'bad_interval'
    END AS problem
FROM wanted
