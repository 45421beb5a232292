WITH kept AS (
    SELECT party_id, upper(regexp_replace(min(tax_id), '[^0-9kK]', '', 'g')) AS characters
    FROM parties
    WHERE replace(tax_id, ' ', '') <> ''
    GROUP BY ALL
)
SELECT party_id AS customer_id,
    replace(characters, 'K', '') || regexp_extract(characters, 'K*$') AS tax_id
FROM kept
