-- The joined table.
SELECT * FROM {{joined_rows}}
