-- uses _records
SELECT * FROM category_cells
