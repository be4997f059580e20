"""Column expressions shared by the operators: row checks, line parsing, buckets."""
