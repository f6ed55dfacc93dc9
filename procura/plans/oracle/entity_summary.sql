-- uses _records
SELECT * FROM summary
