-- The records without a fault, their values in a map by column name.
-- uses: raw_cells
SELECT source, file_path, line_no, map_from_entries(list((column_name, cell))) AS v
FROM raw_cells
GROUP BY source, file_path, line_no
HAVING count(reason) = 0
