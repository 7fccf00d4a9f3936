-- Change requests that assign the key of the row they edit.
SELECT DISTINCT 'product_requests' AS source_table, request_id, principal, 'product_id' AS key_column
FROM product_requests WHERE action <> 'insert' AND list_contains(assigned, 'product_id')
UNION ALL
SELECT DISTINCT 'account_requests', request_id, principal, 'user_id'
FROM account_requests WHERE action = 'update_profile' AND list_contains(assigned, 'user_id')
UNION ALL
SELECT DISTINCT 'account_requests', request_id, principal, 'card_id'
FROM account_requests WHERE action IN ('update_card', 'delete_card') AND list_contains(assigned, 'card_id')
