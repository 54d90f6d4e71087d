"""DataFrame -> DataFrame operators; each works on batch and streaming input alike
unless its docstring says it needs the whole table."""
