"""Readers: landed tables and history files (batch), the bar topic (batch or stream)."""
