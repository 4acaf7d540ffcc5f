"""Jobs that ingest a delivery into the flat store: normalize, validate, then run a full load or a merge."""
