"""Utilities for scalable query plans: size limits, skew handling and lineage truncation."""
