"""kassa: retail sales analytics as Spark DataFrame jobs.

The package loads a retail chain's extracts (towns, goods, branches and the
sales history), purges delivery and freight service items, ranks stores,
warehouses, products and towns by units sold, profiles demand by hour and
weekday, classes products by exact percentiles, and keeps the sales table
current while raw CSV sales files keep arriving.

Layout:
    functions  column expressions (keyword tests, time parts, labels, parsing)
    sources    table readers and CSV writers
    operators  DataFrame -> DataFrame building blocks (purge, joins, top-k, quantiles)
    plans      the reports and pipelines, one function per job
    streaming  Structured Streaming jobs over arriving sales files
"""

__version__ = "0.1.0"
