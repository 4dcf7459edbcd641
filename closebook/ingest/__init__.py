"""Ingestion of landed index and price payloads into the lake as typed rows."""
