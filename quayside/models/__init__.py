"""The warehouse layers: silver tables, staging views, the star schema and SCD Type 2 history tables."""
