"""Model evaluation, model selection and experiment tracking on Spark.

Metric suites are grouped DataFrame aggregations, model selection is a set of
Spark jobs over fold-tagged data, and the experiment tracker is a folder of
Parquet tables that Spark queries like any other data.
"""

__version__ = "0.1.0"
