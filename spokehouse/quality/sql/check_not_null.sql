-- The rows with a null in a checked column.
-- uses: checked_values
SELECT * EXCLUDE (cell) FROM checked_values WHERE cell ISNULL
