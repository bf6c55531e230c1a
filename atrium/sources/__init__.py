"""Reading and writing: tables, CSV files, versioned tables and the shared working folder."""
