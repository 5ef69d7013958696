"""Output sinks for datasets, workbooks and tables that are updated in place."""
