"""Sources and sinks: lakes, inbox folders, catalog tables and relational databases."""
