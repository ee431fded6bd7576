-- uses: file_rows
SELECT * FROM file_rows
