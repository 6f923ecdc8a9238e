"""Iterative algorithms over ``edges`` tables."""
