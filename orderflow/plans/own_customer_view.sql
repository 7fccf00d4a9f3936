-- The signed-in customer's own profile row (first customer id standing in for the caller).
SELECT rtrim(user_id) AS user_id, email, password, first_name, last_name, address, phone
FROM (SELECT DISTINCT * FROM customers WHERE rtrim(user_id) = (SELECT min(rtrim(user_id)) FROM customers))
