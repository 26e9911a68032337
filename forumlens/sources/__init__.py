"""Sources: declared schemas for the stored tables, raw pages and pre-aggregated JSON."""
