-- Raw weather rows appended by batch ingestion: one per valid document, repeats kept.
SELECT * EXCLUDE (payload_id) FROM ({{flatten_weather}})
