-- uses: file_layouts
SELECT season, target, coalesce(header[place], '(absent)') AS source_header, count(*) AS files
FROM file_layouts
GROUP BY ALL
