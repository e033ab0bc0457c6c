"""Sources and sinks: table scans, snapshot JSON files and vendor HTTP."""
