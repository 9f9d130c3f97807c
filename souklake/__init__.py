"""souklake: a Spark-native retail lake for an online electronics shop.

Raw shop data (landed order records, catalog scrapes, stored shop pages and the
customer seed) is turned into bronze, silver and gold tables with DataFrame
transforms. Every public transform is a pure ``DataFrame -> DataFrame``
function; jobs that read tables or write the lake take their paths as
arguments.

Sub-packages:

* ``functions`` – column expressions (SKU and price cleaning, order-time
  parsing) and the small HTML helper used inside Python tasks.
* ``sources``   – declared schemas, table readers, the bronze JSON landing
  zone and the partitioned lake of silver and gold tables.
* ``operators`` – reusable frame operators: first row per key, as-of join,
  validity intervals, connected components, global ranking, gap statistics.
* ``plans``     – the silver, gold, refresh, report, catalog-extraction and
  analytics jobs.
* ``streaming`` – Structured Streaming versions of the landing and refresh
  jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
