"""DataFrame -> DataFrame operators: ingest, id assignment, star join, rollups, conditions."""
