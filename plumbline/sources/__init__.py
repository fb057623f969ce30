"""Table readers, zone writers and report I/O."""
