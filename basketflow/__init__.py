"""basketflow: a Spark-native medallion pipeline for grocery order analytics.

Raw catalogue, order and order-line tables are cleaned into a silver layer,
checked for quality, modelled as a gold star schema and summarised into
customer-behaviour KPIs, basket analytics and models. Every operator is a
DataFrame-to-DataFrame function built from native Spark expressions.
"""

__version__ = "0.1.0"
