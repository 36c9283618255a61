"""tripstar: a Spark-native taxi-trip warehouse.

Monthly trip files land in a folder; tripstar loads them into a raw (Bronze)
table with lineage, cleans and unifies the yellow and green services under
declarative rule sets (Silver), builds a star schema of eight dimensions and one
trip fact (Gold), runs data-quality checks in a single pass per model and
answers demand, revenue, tip, speed, duration and peak-hour questions.

Everything is expressed with DataFrame operations so that Catalyst prunes
columns, pushes filters into the Parquet scan and picks broadcast joins for the
small lookup tables.
"""

__version__ = "0.1.0"
