"""Jobs: whole runs from a folder of tables to a result DataFrame or files."""
