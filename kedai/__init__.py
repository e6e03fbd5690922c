"""kedai: Spark jobs for restaurant sales from food-delivery platforms.

The package turns landed platform exports (Grab ledgers and insights, Shopee
order and wallet workbooks, GoFood bookings and metric responses) plus a
merchant roster into cleaned masters, monthly baselines, daily store metrics,
audits and a warehouse fact table.  Every operator is a DataFrame-to-DataFrame
function built from Spark SQL expressions so Catalyst can prune, push down and
fuse the work.
"""

__all__ = ["catalog", "session"]
