"""Storage layer: the data lake, incremental tables, the string-typed warehouse and scratch space."""
