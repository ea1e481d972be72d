"""Generic DataFrame operators. They take DataFrames and column names only."""
