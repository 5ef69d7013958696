"""Generic, table-agnostic DataFrame operators, parameterized by key and measure columns."""
