-- uses _records
SELECT * FROM master
