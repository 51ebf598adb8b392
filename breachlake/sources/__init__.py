"""Sources and sinks: CSV drops, Parquet layers, fingerprints, manifests, reports, lineage."""
