"""Storage for the star schema and its auxiliary tables, in Parquet or in a relational database."""
