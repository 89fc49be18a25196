"""Sources and sinks: table readers and writers, and model bundles."""
