"""cuadre: credit-portfolio reconciliation on Spark.

The package matches loan originations against the accounting ledger, attaches the
risk engine's parameters, scores and buckets the differences, flags outliers by an
exact percentile, runs data-quality checks and publishes KPIs and concentration
reports. Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans the joins, shuffles and aggregations.

Layout:

- ``cuadre.sources``: declared feed schemas, Parquet and CSV readers, sinks.
- ``cuadre.functions``: column expressions (buckets, scores, UTC day arithmetic).
- ``cuadre.operators``: reconciliation, enrichment, quality rules, reports,
  exact and approximate quantiles, current-state merges, connected components.
- ``cuadre.plans``: named jobs that read the three feeds from a folder and
  return one result each.
- ``cuadre.streaming``: Structured Streaming jobs over the landing ledger feed.
"""

from cuadre.config import DEFAULT_QUANTILE, DEFAULT_TOLERANCE

__all__ = ["DEFAULT_QUANTILE", "DEFAULT_TOLERANCE"]
