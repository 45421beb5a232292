WITH bins AS (
    SELECT variable, bin_no, count(*) FILTER (bad_1m = 0) AS goods,
        count(*) FILTER (bad_1m = 1) AS bads
    FROM binned_sample
    GROUP BY ALL
), totalled AS (
    SELECT *, sum(goods) OVER own AS all_goods, sum(bads) OVER own AS all_bads
    FROM bins
    WINDOW own AS (PARTITION BY variable)
), weighed AS (
    SELECT *, if(all_goods * all_bads = 0, 0, goods / all_goods) AS good_share,
        if(all_goods * all_bads = 0, 0, bads / all_bads) AS bad_share,
        ln(coalesce(nullif(good_share, 0), 0.0001) / coalesce(nullif(bad_share, 0), 0.0001)) AS woe,
        (good_share - bad_share) * woe AS iv_part
    FROM totalled
)
SELECT variable, bin_no, goods, bads, 100 * goods / (goods + bads) AS pct_good_row,
    100 * bads / (goods + bads) AS pct_bad_row,
    100 * (goods + bads) / (all_goods + all_bads) AS pct_pop, good_share, bad_share, woe, iv_part,
    sum(iv_part) OVER (PARTITION BY variable) AS iv_total,
    goods / greatest(bads, 1) AS good_bad_ratio
FROM weighed
