-- uses: top_five
SELECT * FROM top_five
