"""Generic DataFrame operators: dedup, normalisation, flattening, incremental maintenance."""
