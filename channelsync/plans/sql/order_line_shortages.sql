WITH {shortages}
SELECT * FROM shortages
