"""Data sources and sinks: explicit schemas, readers, stores and topics."""
