"""Server log ingestion, validation and cleaning."""
