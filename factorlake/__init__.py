"""factorlake: daily market-factor tables built on Spark.

Raw vendor snapshots, HTTP responses, trade ticks and scored news go in;
de-duplicated daily bars, price / volume / liquidity / fundamental factors
and partitioned, compacted factor tables come out.  Every transformation is
a ``DataFrame -> DataFrame`` function so that Catalyst plans the whole job;
I/O happens only at the edges (``factorlake.sources`` and
``factorlake.plans.lake``).
"""

__all__ = ["numeric", "timeutil", "schemas"]
