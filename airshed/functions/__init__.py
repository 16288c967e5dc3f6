"""Column expressions shared by batch and streaming code. None of them use Python UDFs."""
