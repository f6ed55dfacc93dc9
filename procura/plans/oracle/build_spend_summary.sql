-- uses _records
SELECT * FROM spend
