"""marketlake: a Spark-native data lake and report engine for online-marketplace data.

Raw marketplace tables land in a raw zone, are cleaned into trusted Parquet tables with
row audits, and feed refined reports on spending by region, category sales and ratings,
delivery time and satisfaction, seller performance, payment methods and monthly trends.

Every job is a DataFrame plan: Spark plans the joins, shuffles and aggregations; Python only
wires the steps together.
"""

__version__ = "0.1.0"
