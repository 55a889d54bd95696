-- Each line id's last valid row.
SELECT * FROM winning_lines
