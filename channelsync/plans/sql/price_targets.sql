WITH {price_targets}
SELECT * FROM targets
