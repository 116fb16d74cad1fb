WITH {manifest}
SELECT message_id, chunk_no, first, last, date, currency_code, currency_symbol, delivery_methods FROM manifest
