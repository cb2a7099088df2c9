"""Column-level helpers: money, time parsing, labels, names and ratios.

Everything here returns a ``Column`` made of built-in expressions, so it stays
inside whole-stage code generation.
"""
