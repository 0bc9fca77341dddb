"""Data sources and sinks: the message log, tables and stores."""
