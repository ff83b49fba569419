"""Readers and writers: landed line tables, raw text files, sorted text output."""
