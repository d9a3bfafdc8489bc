-- Reads tagged_values from tagged_stored_cells.
SELECT * FROM verdicts
