"""Jobs built from the operators: silver, gold, the refinement run, reports, catalog and backfill."""
