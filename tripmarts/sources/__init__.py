"""Readers and writers for source files, warehouse tables and relational databases."""
