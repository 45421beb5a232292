WITH notes AS (
    SELECT customer_id, order_id, trim(credit_amount, ' ') AS credit_text,
        trim(replace(replace(recovered_amount, '.', ''), ',', '.'), ' ') AS recovered_text
    FROM claims
    WHERE claim_class IN ('RESTRICTION', 'COST RECOVERY') AND note_status <> 'CANCELLED'
        AND process_status <> 'CANCELLED' AND reason <> 'RULE CHANGE'
    QUALIFY row_number() OVER (
        PARTITION BY credit_note_id
        ORDER BY order_id DESC NULLS LAST, customer_id DESC NULLS LAST,
            credit_amount DESC NULLS LAST, recovered_amount DESC NULLS LAST
    ) = 1
), amounts AS (
    SELECT customer_id, order_id,
        CASE WHEN regexp_full_match(credit_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN try_cast(credit_text AS DECIMAL(38, 10)) END AS credit,
        CASE WHEN regexp_full_match(recovered_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN try_cast(recovered_text AS DECIMAL(38, 10)) END AS recovered
    FROM notes
)
SELECT customer_id, order_id, count(*) AS notes, sum(credit)::DOUBLE AS credit_total,
    sum(recovered)::DOUBLE AS recovered_total,
    round(sum(credit) - sum(recovered), 2)::DOUBLE AS net_loss
FROM amounts
GROUP BY ALL
