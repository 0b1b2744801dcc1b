-- uses: events
SELECT * FROM adverse_events
