"""Reading feeds, landing them with lineage, and storing layer tables."""
