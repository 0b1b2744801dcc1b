-- uses: blanks
SELECT
    record_id,
    field_name,
    row_number() OVER (PARTITION BY row_no, field_name ORDER BY place)::INT AS ordinal,
    trim(piece, (FROM blanks)) AS item
FROM (SELECT row_number() OVER () AS row_no, * FROM external_trials)
    UNPIVOT (cell FOR field_name IN (conditions, interventions, locations, sponsors)),
    unnest(string_split(cell, '|')) WITH ORDINALITY AS pieces(piece, place)
WHERE trim(piece, (FROM blanks)) <> ''
