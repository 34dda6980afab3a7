"""Operators: DataFrame-to-DataFrame steps of the study."""
