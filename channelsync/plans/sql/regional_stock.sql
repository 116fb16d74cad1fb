WITH {feed_rows}
SELECT product_id, default_code, region, date_added, colour, potential_qty FROM feed_rows
