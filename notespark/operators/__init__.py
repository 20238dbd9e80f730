"""Table-to-table annotation operators."""
