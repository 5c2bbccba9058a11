"""touchline: football data cleaning and reporting on Apache Spark.

Raw tables are cleaned by declarative contracts into stage tables, and the
stage tables feed reporting marts and match, player, valuation and transfer
reports.  Everything is expressed with DataFrame operations so that Catalyst
plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
