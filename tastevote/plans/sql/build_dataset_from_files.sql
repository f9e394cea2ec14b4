WITH $file_dataset
SELECT * FROM dataset
