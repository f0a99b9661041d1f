"""logscope: ad-exchange and web-log analytics on Spark.

Raw bid-log lines become a typed table; reports count requests, bids,
impressions, clicks and spend per region, day and app; access-log hits are
placed in provinces by IP range; tokens, keys and URLs are counted and
ranked; streams keep per-batch and running counts; results go to files,
relational databases and key-value stores.

Modules: ``functions`` (column expressions), ``sources`` (scans and
parsers), ``operators`` (DataFrame transforms), ``sinks`` (writers),
``streaming`` (Structured Streaming jobs) and ``plans`` (complete jobs
over a folder of input tables).
"""

__version__ = "0.1.0"
