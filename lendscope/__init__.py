"""lendscope: loan-repayment analytics on Spark.

Cleans loan listings, turns daily news files into state tone, aligns state
economic series into a lagged monthly panel, joins them into one model frame,
and fits and compares repayment classifiers, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
