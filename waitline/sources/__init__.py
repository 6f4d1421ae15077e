"""Reading landed payloads and tables, and writing raw tables and marts."""
