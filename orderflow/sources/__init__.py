"""Readers and writers for the order-flow tables, seeds, topic and reports."""
