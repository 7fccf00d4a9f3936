-- Orders and revenue per order date and status.
WITH t AS (
  SELECT rtrim(order_id) AS order_id, rtrim(product_id) AS product_id, paid_price, quantity
  FROM order_items GROUP BY ALL
), lines AS (
  SELECT order_id, product_id, quantity FROM t
  QUALIFY count(*) OVER (PARTITION BY order_id, product_id) = 1
), priced AS (
  SELECT l.order_id, l.product_id, l.quantity,
         TRY_CAST((1 - p.discount) * p.sales_price AS DECIMAL(10,2)) AS paid_price
  FROM lines l LEFT JOIN products p ON p.product_id = l.product_id
), totals AS (
  SELECT o.order_id, TRY_CAST(sum(priced.paid_price * priced.quantity) AS DECIMAL(10,2)) AS total_amount
  FROM (SELECT DISTINCT rtrim(order_id) AS order_id FROM shop_orders) o
  LEFT JOIN priced ON priced.order_id = o.order_id GROUP BY o.order_id
), o AS (
  SELECT DISTINCT rtrim(order_id) AS order_id, rtrim(user_id) AS user_id, order_date, total_amount,
         rtrim(card_id) AS card_id, shipping_address, status, lower(trim(status)) AS status_norm,
         CASE WHEN regexp_full_match(order_date, '[0-9]{3,4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{3,4}')
                THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END AS order_day
  FROM shop_orders
)
SELECT o.order_day AS order_date,
       CASE WHEN o.status_norm IN ('placed', 'in preparation', 'ready to ship', 'shipped')
            THEN o.status_norm ELSE 'other' END AS status,
       count(*) AS orders, count(t.total_amount) AS orders_with_total,
       CAST(sum(t.total_amount) AS DECIMAL(20,2)) AS revenue
FROM o LEFT JOIN totals t ON t.order_id = o.order_id
GROUP BY ALL
