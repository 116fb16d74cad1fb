WITH {atp}
SELECT * FROM atp
