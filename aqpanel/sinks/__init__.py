"""Writers: partitioned CSV output per split and station, and the fitted parameter table."""
