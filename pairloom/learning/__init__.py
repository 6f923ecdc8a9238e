"""Models for incomplete preference lists: score imputation, rank aggregation and candidate recommendation."""
