WITH {variant_match}
SELECT sku, response_id, status, variant_id, inventory_item_id, item_gid_b64, available FROM variant_match
