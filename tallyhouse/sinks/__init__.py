"""Data sinks: the versioned warehouse, warehouse loads and merges, SQL scripts and JDBC."""
