WITH {reconciled}
SELECT message_id, route, batch_no, CAST(COUNT(*) AS INTEGER) AS entries,
       CAST(to_json(list(CASE WHEN route = 'stock_feed_changed'
                              THEN json_object('inventoryItemId', item_gid_b64, 'availableDelta', delta)
                              ELSE json_object('inventoryItemId', inventory_item_gid, 'delta', delta,
                                               'locationId', 'gid://shop/Location/7001') END
                         ORDER BY line_no)) AS VARCHAR) AS payload
FROM reconciled WHERE status = 'Pending Update'
GROUP BY message_id, route, batch_no
