WITH {price_targets}, {price_lists}
SELECT t.message_id, t.customer_ref, COALESCE(t.reason, v.reason) AS reason
FROM targets t LEFT JOIN list_verdicts v ON v.pricelist_id = t.pricelist_id
WHERE COALESCE(t.reason, v.reason) IS NOT NULL
