"""Readers and writers: message logs, warehouse tables, JSON message sinks."""
