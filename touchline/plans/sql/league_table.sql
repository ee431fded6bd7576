-- uses: standings
SELECT * FROM standings
