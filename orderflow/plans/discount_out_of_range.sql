-- Discounts not strictly between zero and one.
SELECT DISTINCT 'products' AS table_name, 'discount_range' AS rule, rtrim(product_id) AS row_key
FROM products WHERE discount IS NOT NULL AND (discount <= 0 OR discount >= 1)
