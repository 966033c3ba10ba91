-- uses: calls_cleaned
SELECT DISTINCT * FROM calls_cleaned
