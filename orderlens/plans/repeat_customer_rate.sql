-- Per customer state: persons, persons with two or more valid orders overall, and their share.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), c AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_customers)
  WHERE customer_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
), oc AS (SELECT c.customer_unique_id AS person, c.customer_state AS state FROM o JOIN c USING (customer_id)),
tot AS (SELECT person, count(*) AS n FROM oc GROUP BY 1),
g AS (
  SELECT state, count(DISTINCT person) AS persons,
         count(DISTINCT person) FILTER (WHERE person IN (SELECT person FROM tot WHERE n >= 2)) AS repeat_persons
  FROM oc GROUP BY 1
)
SELECT state, CAST(persons AS BIGINT) AS persons, CAST(repeat_persons AS BIGINT) AS repeat_persons,
       CAST(((20000 * repeat_persons + persons) // (2 * persons)) * 0.01 AS DECIMAL(5, 2)) AS repeat_pct
FROM g
