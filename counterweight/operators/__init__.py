"""Table-agnostic DataFrame operators, parameterised by column names or a layout."""
