"""Data sources and sinks: input directories, tables, lake layers and external stores."""
