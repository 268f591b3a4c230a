"""Jobs that profile the source data to inform warehouse design."""
