"""Conformed layer, marts and reports as DataFrame plans."""
