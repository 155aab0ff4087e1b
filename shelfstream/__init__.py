"""shelfstream: Spark DataFrame and Structured Streaming jobs for online-shop data.

The library ingests product and client-request messages, filters banned
products, keeps price and stock statistics per category, indexes and searches
the catalog, summarises client behaviour, recommends products, and turns broker
monitoring samples into dashboards, alerts and grouped notifications.

Every operator is a ``DataFrame -> DataFrame`` function, so jobs compose with
``DataFrame.transform`` and the same code serves batch tables and streams
wherever Spark allows it.  ``shelfstream.plans`` holds ready-made jobs that read
the shop's tables from a folder.
"""

__version__ = "0.1.0"
