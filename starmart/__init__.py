"""starmart: a sales data warehouse built and queried with Spark DataFrames.

Loads landed sources into typed staging tables, builds a star schema of
entity and calendar dimensions around an order-line fact, checks keys and
column limits, keeps dimension history, and answers revenue reports, all as
DataFrame plans that Spark distributes.
"""

__version__ = "0.1.0"
