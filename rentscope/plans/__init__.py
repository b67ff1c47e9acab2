"""Reports and flows: market analyses, cleaning-rule reports, snapshot history, ingestion, stored-table flows, approximate variants and price quality."""
