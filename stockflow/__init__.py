"""stockflow: order-fulfilment, stock and plant-output analysis on Spark.

Raw feeds are refined through bronze, silver and gold layers into one daily
table; operators answer delivery, stock, production and what-if questions over
it. See :mod:`stockflow.jobs` for one runnable job per question.
"""

__version__ = "0.1.0"
