"""Text-corpus operators: filters, deduplication, mixing, formatting, search and packing."""
