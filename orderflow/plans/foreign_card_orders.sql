-- Orders not paid with one of the buyer's own cards.
SELECT DISTINCT 'shop_orders' AS table_name, 'card_owner' AS rule, rtrim(o.order_id) AS row_key
FROM shop_orders o
WHERE o.card_id IS NOT NULL AND o.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cards c WHERE rtrim(c.card_id) = rtrim(o.card_id)
                                          AND rtrim(c.owner_id) = rtrim(o.user_id))
