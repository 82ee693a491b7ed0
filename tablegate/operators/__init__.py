"""Table-to-table operators: columns, dedup, filters, contracts, merges, sketches."""
