"""Declared table schemas, raw readers and warehouse writers."""
