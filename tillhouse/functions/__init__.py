"""Parsing and metric expressions, all evaluated in the JVM.

The parsers take and return SQL strings for use with ``expr`` and ``selectExpr``. They are applied
to every column of wide tables in every micro-batch, where building the equivalent ``Column``
objects would take thousands of Py4J calls.
"""
