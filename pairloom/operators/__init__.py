"""DataFrame transformations over preference lists and pairings."""
