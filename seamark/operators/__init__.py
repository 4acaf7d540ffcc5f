"""Generic DataFrame operators, independent of the sea rescue domain."""
