-- uses: blanks
-- Headers, cells and records of the CSV files, for files whose quotes only stand around cells.
csv_texts AS (
    SELECT
        file_id,
        file_path,
        regexp_replace(body, '^\x{FEFF}', '') || chr(10) AS text,
        regexp_extract(text, '^((?:"[^"]*"|[^"\n])*\n)*') AS closed_text
    FROM landing_files
    WHERE source_type = 'csv'
),
csv_lines AS (
    SELECT
        file_id,
        (row_number() OVER (PARTITION BY file_id ORDER BY place) - 1)::INT AS record_no,
        list_transform(
            regexp_extract_all(line, '((?:"[^"]*"|[^",\n])*?)(?:,|\r?\n)', 1),
            lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
        ) AS cells
    FROM csv_texts,
        unnest(regexp_extract_all(closed_text, '(?:"[^"]*"|[^"\n])*\n'))
            WITH ORDINALITY AS lines(line, place)
    WHERE trim(line, (FROM blanks)) <> ''
),
csv_labels AS (
    SELECT
        file_id,
        place::INT AS column_no,
        raw_header,
        if(raw_header = '', 'Unnamed: ' || (place - 1), raw_header) AS label,
        row_number() OVER (PARTITION BY file_id, label ORDER BY raw_header = '', place) AS turn,
        list(label) OVER (PARTITION BY file_id) AS taken
    FROM csv_lines, unnest(cells) WITH ORDINALITY AS headers(raw_header, place)
    WHERE record_no = 0
),
csv_headers AS (
    SELECT
        file_id,
        column_no,
        raw_header,
        regexp_replace(lower(trim(choices[turn], (FROM blanks))), '[ -]', '_', 'g') AS column_name
    FROM (
        SELECT *, [label] || [
            label || '.' || n FOR n IN range(1, len(taken) + 1) IF label || '.' || n NOT IN taken
        ] AS choices
        FROM csv_labels
    )
),
csv_columns AS (
    SELECT *, column_no = max(column_no) OVER (PARTITION BY file_id, column_name) AS kept
    FROM csv_headers
),
sound_csv_files AS (
    SELECT file_id, file_path
    FROM csv_texts JOIN csv_lines USING (file_id)
    WHERE text = closed_text
    GROUP BY ALL
    HAVING max(len(cells)) = arg_min(len(cells), record_no)
),
csv_cells AS (
    SELECT file_id, file_path, record_no, column_no, column_name, if(cells[column_no] IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ), NULL, cells[column_no]) AS cell
    FROM csv_lines JOIN sound_csv_files USING (file_id) JOIN csv_columns USING (file_id)
    WHERE record_no > 0 AND kept
),
csv_records AS (
    SELECT
        file_id,
        record_no,
        'csv:' || file_path AS source,
        count(*)::INT AS n_keys,
        count(cell)::INT AS n_filled,
        to_json(map_from_entries(list((column_name, cell) ORDER BY column_no))) AS payload
    FROM csv_cells
    GROUP BY ALL
)
