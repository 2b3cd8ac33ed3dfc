"""Column expressions for parsing spreadsheet cells. They all run in the JVM and never raise."""
