-- uses: staged_fields
SELECT id, if(is_nested, 'api', 'csv') AS layout FROM documents
