WITH reviewed AS (
    SELECT party_id, max(founded_date) AS founded_date, max(registered_date) AS registered_date
    FROM (SELECT *, unnest(credit_reviews) AS review FROM parties)
    WHERE inactive = false AND is_foreign = true AND review.grade IS NOT NULL
    GROUP BY ALL
)
SELECT own.customer_id, own.payer_id,
    coalesce(payer.customer_country, own.customer_country) AS country, founded_date, registered_date
FROM customer_master own
LEFT JOIN customer_master payer ON payer.customer_id = own.payer_id
LEFT JOIN reviewed ON reviewed.party_id = own.customer_id
