-- All white space characters, as one string to trim by.
blanks AS (
    SELECT string_agg(chr(code::INT), '')
    FROM range(1, 12289) AS codes(code)
    WHERE regexp_matches(chr(code::INT), '[\pZ\t-\r\x1c-\x1f\x85]')
)
