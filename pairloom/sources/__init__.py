"""Readers, writers and generators for preference lists and matchings."""
