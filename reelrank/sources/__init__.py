"""Storage I/O: input tables, text files, log streams and output tables."""
