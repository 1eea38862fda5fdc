"""Column expressions shared by jobs: record rendering and value cleaning."""
