-- Cards sorted by owner, then card id.
SELECT rtrim(owner_id) AS owner_id, rtrim(card_id) AS card_id, holder_name, expire_date
FROM (SELECT DISTINCT * FROM cards) ORDER BY 1, 2
