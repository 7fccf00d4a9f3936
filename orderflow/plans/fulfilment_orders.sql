-- Orders without total or card.
SELECT DISTINCT order_id, user_id, order_date, shipping_address, status FROM shop_orders
