-- uses: ingest_seasons
SELECT * FROM ingest_seasons
