"""Jobs over a folder of tables: loads, rebuilds, checks and reports."""
