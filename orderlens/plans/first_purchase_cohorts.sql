-- Persons per first-purchase month cohort and calendar months since, effective orders.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), c AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_customers)
  WHERE customer_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
), e AS (
  SELECT c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp) AS m
  FROM o JOIN c USING (customer_id) WHERE o.order_status IN ('approved', 'invoiced', 'processing', 'shipped', 'delivered')
), f AS (SELECT person, min(m) AS cohort FROM e GROUP BY 1)
SELECT strftime(f.cohort, '%Y-%m') AS cohort,
       CAST((year(e.m) - year(f.cohort)) * 12 + month(e.m) - month(f.cohort) AS INTEGER) AS months_after,
       CAST(count(DISTINCT e.person) AS BIGINT) AS persons
FROM e JOIN f USING (person) GROUP BY 1, 2
