"""Data sources and sinks: CSV deliveries, persisted tables and relational databases."""
