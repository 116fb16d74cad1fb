WITH {price_lists}
SELECT * FROM chunks
