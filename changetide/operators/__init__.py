"""Reusable DataFrame transformations. Grouping, ordering and join operators stay parallel under key skew."""
