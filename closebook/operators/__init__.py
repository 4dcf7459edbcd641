"""Generic DataFrame operators, parameterized by keys and columns, with no pricing logic."""
