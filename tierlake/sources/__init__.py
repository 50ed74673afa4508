"""Sources and sinks: landed files and catalog tables."""
