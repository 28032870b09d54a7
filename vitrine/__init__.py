"""vitrine: a Spark-native data engine for a clothing retailer.

It turns ERP stock, catalogue and price extracts and the store-side order tables into
the tables a storefront needs (stock per SKU with channel prices, the product catalogue,
the customer master), validated ERP order payloads, reconciled and enriched orders, and
operational reports. Every operator is a lazy ``DataFrame -> DataFrame`` transformation
built from Spark's own functions, so Catalyst plans, prunes and distributes the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
