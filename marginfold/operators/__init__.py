"""Generic DataFrame operators, parameterized by column names or roles rather than tied to a specific table."""
