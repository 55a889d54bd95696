-- Surviving lines whose order or product is unknown.
SELECT * EXCLUDE (copies) FROM screened_lines WHERE starts_with(_rejection_reason, 'orphan')
