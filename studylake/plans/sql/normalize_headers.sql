-- uses: csv_files
SELECT * FROM csv_columns
