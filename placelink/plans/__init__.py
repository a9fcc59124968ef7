"""Jobs of the restaurant linkage project, written as DataFrame plans."""
