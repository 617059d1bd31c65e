"""Source extract readers and table I/O."""
