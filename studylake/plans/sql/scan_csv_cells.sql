-- uses: csv_files
SELECT file_id, record_no, column_name, cell FROM csv_cells
