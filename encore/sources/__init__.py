"""Table readers, cleaning rules and model folders."""
