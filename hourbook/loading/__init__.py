"""Jobs that build and update stored tables. Each is safe to rerun after an interruption."""
