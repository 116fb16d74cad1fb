WITH {price_lists}
SELECT * FROM matrix
