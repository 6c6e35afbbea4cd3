"""Readers that turn tables, text files, archives, JSON and web pages into DataFrames."""
