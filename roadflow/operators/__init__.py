"""DataFrame -> DataFrame transforms of the warehouse, reports, data quality and messages."""
