-- uses: typed_lineups
SELECT * EXCLUDE (team_key) FROM typed_lineups
