"""marketlens: commerce and content analytics on Apache Spark.

Order exports from three shops and content metrics from four channels
become validated, deduplicated tables; sales, retention, identity,
engagement, content-to-sales and influencer analytics are DataFrame
functions over those tables.  Every function takes and returns Spark
DataFrames and leaves planning to Catalyst.
"""

__version__ = "0.1.0"
