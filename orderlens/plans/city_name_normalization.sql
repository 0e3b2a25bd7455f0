-- Customer city spellings grouped by folded name (lower case, no accents, single blanks) and state.
WITH c AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_customers)
  WHERE customer_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
)
SELECT trim(regexp_replace(strip_accents(lower(customer_city)), '\s+', ' ', 'g')) AS folded_city, customer_state AS state,
       CAST(count(DISTINCT customer_city) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS customers
FROM c WHERE customer_city IS NOT NULL GROUP BY 1, 2
