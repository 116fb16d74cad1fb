WITH {price_lists}
SELECT * FROM list_verdicts
