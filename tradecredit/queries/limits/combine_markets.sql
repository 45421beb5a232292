WITH feed AS (
    SELECT *, upper(regexp_replace(tax_id, '[^0-9kK]', '', 'g')) AS characters,
        replace(characters, 'K', '') || regexp_extract(characters, 'K*$') AS identity
    FROM cross_market
    WHERE NOT isnan(domestic_score) AND NOT isnan(domestic_limit)
), domestic AS (
    SELECT * FROM feed
    WHERE identity <> ''
    QUALIFY row_number() OVER (
        PARTITION BY identity, reference_month ORDER BY domestic_id DESC, customer_id DESC) = 1
)
SELECT d.customer_id, d.month, d.tax_id, x.domestic_id,
    x.domestic_limit / nullif(d.credit_limit + x.domestic_limit, 0) AS domestic_share,
    CASE WHEN domestic_share > 0.70 THEN x.domestic_score ELSE adjusted_score END AS combined_score,
    CASE WHEN combined_score <= 0.02 THEN '1-LOW' WHEN combined_score <= 0.30 THEN '2-MEDIUM'
        ELSE '3-HIGH' END AS combined_band,
    d.credit_limit + x.domestic_limit AS combined_limit
FROM credit_decisions_job d
JOIN domestic x ON x.identity = d.tax_id AND x.reference_month = d.month
