-- Raw weather table after streaming ingestion: one row per valid landed document, each loaded once.
SELECT * EXCLUDE (payload_id) FROM ({{flatten_weather}})
