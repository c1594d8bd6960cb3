"""Jobs that fully refresh the star schema or build its individual tables."""
