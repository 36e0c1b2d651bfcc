"""Readers and writers: input tables and the text formats ranking runs exchange."""
