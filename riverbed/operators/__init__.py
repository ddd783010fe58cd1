"""Relational building blocks. Each takes and returns DataFrames and works on
batch and streaming input unless its docstring says otherwise."""
