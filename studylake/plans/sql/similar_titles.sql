-- uses: title_pairs
SELECT * FROM title_pairs
