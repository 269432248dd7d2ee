"""Data sources and sinks: inputs, document stores, tables and exports."""
