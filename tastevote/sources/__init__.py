"""Readers and writers for typed tables, raw delimited files, published outputs and saved models."""
