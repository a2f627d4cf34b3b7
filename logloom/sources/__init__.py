"""Sources and sinks: input tables, stored tables and logs, and connectors to external systems."""
