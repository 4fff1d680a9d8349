"""Reading landed sheets, landing with validation, workbook ingest and report sinks."""
