"""Query plan helpers: materialized intermediate results, skew-aware joins and aggregations."""
