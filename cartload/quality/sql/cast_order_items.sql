-- Every delivered line, typed.
SELECT * FROM typed_lines
