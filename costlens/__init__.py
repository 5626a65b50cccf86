"""costlens: cost-to-serve and profitability analytics on Spark.

The package turns invoice-line ledgers into reporting tables: cleaned and
harmonised lines, cost ratios, fiscal-year roll-ups, recency-weighted cohort
benchmarks, breach recency and frequency, monthly trends, root-cause rankings
and data-quality reports.  Every job is a Spark DataFrame plan; see README.md.
"""

__version__ = "0.1.0"
