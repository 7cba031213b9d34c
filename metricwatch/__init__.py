"""metricwatch: watch retail business metrics at scale on Apache Spark.

Cleans raw sales, product, stock, traffic and refund tables; builds daily and
weekly KPIs; flags unusual days with rolling z-scores and an isolation forest;
and ranks the likely causes of each alert. Every step is a function from
DataFrames to a DataFrame, so Catalyst plans each job as a whole.
"""

__version__ = "0.1.0"
