"""funnelkit: web-session attribution and hotel-booking reports on Spark.

The package turns two families of raw tables into reports:

* nested web analytics events (one row per collected event, with repeated
  key/typed-value parameters) become sessions, attributed sessions, landing
  page and engagement facts, ordered journeys and daily user roll-ups;
* relational booking tables (reservations, orders, guest addresses, payment
  collections and the chain dimension) become funnel and collection reports.

Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function built from Spark built-ins so Catalyst can prune columns, push
filters into the Parquet scan and plan partial aggregation. Query functions in
:mod:`funnelkit.plans` take ``(spark, root)`` where ``root`` is the folder that
holds one Parquet file (or directory) per table.
"""

__all__ = ["config", "schemas"]
