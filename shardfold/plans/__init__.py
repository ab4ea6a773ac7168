"""Jobs and named reports over a folder of source tables."""
