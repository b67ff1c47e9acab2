"""Table-level operators: cleaning of the raw datasets and the per-listing calendar roll-up."""
