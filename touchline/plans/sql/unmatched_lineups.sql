-- uses: unlinked_lineups
SELECT * EXCLUDE (spelling) FROM unlinked_lineups
