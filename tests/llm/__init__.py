"""Tests for the LLM training data operators. All texts, labels and vectors are synthetic."""
