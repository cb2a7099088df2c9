"""Period reports over the marts.

Every report is a function of mart DataFrames and literal parameters (a
``Period``, an ``as_of`` date, a balance), never of interpolated SQL text.
Measures that a dashboard would compute afterwards are columns here. Money
sums stay decimal until they are shown in millions. Top-k reports sort and
limit with Spark's distributed top-k before numbering the kept rows.
"""
