-- uses: typed_players
SELECT * FROM typed_players
