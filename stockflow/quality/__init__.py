"""Data quality checks on the inputs and the panel, to be reviewed before publishing."""
