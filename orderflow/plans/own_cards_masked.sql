-- The caller's cards with numbers starred but for the last four characters.
SELECT rtrim(card_id) AS card_id,
       CASE WHEN length(card_number) >= 4 THEN repeat('*', length(card_number) - 4) || right(card_number, 4) END
         AS card_number,
       holder_name, expire_date, cvc_code, billing_address, rtrim(owner_id) AS owner_id
FROM (SELECT DISTINCT * FROM cards WHERE rtrim(owner_id) = (SELECT min(rtrim(owner_id)) FROM cards))
