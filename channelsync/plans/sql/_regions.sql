-- Warehouse regions of the stock feed: UK = 1, 8, 10, 20; IRE = 19; GER = 21.
regions(warehouse_id, region) AS (VALUES (1, 'UK'), (8, 'UK'), (10, 'UK'), (20, 'UK'), (19, 'IRE'), (21, 'GER'))
