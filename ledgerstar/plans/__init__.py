"""Jobs built from the operators: the warehouse refresh, its load log, and the
reports over the star schema."""
