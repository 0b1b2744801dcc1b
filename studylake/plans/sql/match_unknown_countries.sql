-- uses: lists
-- DuckDB counts edits in bytes, so each character of a pair is first replaced by a one-byte one.
WITH unknown_names AS (
    SELECT country, count(*) AS mentions
    FROM staged_locations
    WHERE country <> '' AND country NOT IN (SELECT name FROM countries)
    GROUP BY country
),
distances AS (
    SELECT
        country,
        name,
        lower(country || name) AS alphabet,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
        levenshtein(
            translate(lower(country), alphabet, bytes), translate(lower(name), alphabet, bytes)
        )::INT AS distance
    FROM unknown_names JOIN countries ON abs(length(country) - length(name)) <= 2
)
SELECT country, mentions, name AS suggestion, distance
FROM unknown_names LEFT JOIN (SELECT * FROM distances WHERE distance <= 2) USING (country)
QUALIFY row_number() OVER (PARTITION BY country ORDER BY distance, name) = 1
