-- Cards expired on the latest order date, or with an unreadable or missing expiry, with their open orders.
WITH day AS (
  SELECT max(CASE WHEN regexp_full_match(order_date, '[0-9]{3,4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
                  WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{3,4}')
                    THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END) AS d
  FROM shop_orders),
c AS (
  SELECT DISTINCT rtrim(card_id) AS card_id, rtrim(owner_id) AS owner_id, expire_date FROM cards),
e AS (
  SELECT *,
         CASE WHEN regexp_full_match(expire_date, '[0-9]{1,2}/[0-9]{2}')
                THEN last_day(TRY_CAST('20' || split_part(expire_date, '/', 2) || '-'
                                       || lpad(split_part(expire_date, '/', 1), 2, '0') || '-01' AS DATE))
              WHEN regexp_full_match(expire_date, '[0-9]{3,4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(expire_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(expire_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{3,4}')
                THEN CAST(try_strptime(expire_date, '%m/%d/%Y') AS DATE) END AS expires_on
  FROM c),
p AS (
  SELECT e.*, CASE WHEN expire_date IS NULL THEN 'missing_expiry'
                   WHEN expires_on IS NULL THEN 'unreadable_expiry'
                   WHEN expires_on < (SELECT d FROM day) THEN 'expired' END AS problem
  FROM e),
o AS (
  SELECT card_id, count(*) AS open_orders
  FROM (SELECT DISTINCT rtrim(order_id) AS order_id, rtrim(card_id) AS card_id FROM shop_orders
        WHERE coalesce(lower(trim(status)) <> 'shipped', true))
  GROUP BY 1)
SELECT p.card_id, p.owner_id, p.expire_date, p.expires_on, p.problem, coalesce(o.open_orders, 0) AS open_orders
FROM p LEFT JOIN o ON o.card_id = p.card_id
WHERE p.problem IS NOT NULL
