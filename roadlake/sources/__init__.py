"""Sources and sinks: tables, CSV landing folders, the warehouse catalog and the message topic."""
