SELECT customer_name, max(a.clean_name) AS clean_name, count(DISTINCT a.clean_name) AS candidates
FROM name_aliases a
WHERE customer_name IS NOT NULL
GROUP BY ALL
