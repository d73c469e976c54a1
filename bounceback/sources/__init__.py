"""Validated input readers and fault-tolerant output writers."""
