"""fxlake: foreign-exchange rate ingestion and analytics on Spark.

Landed provider responses become one canonical rate table; rows are
validated, quarantined, merged idempotently and summarised into return,
volatility, data-quality and lineage marts.  Everything is expressed as
DataFrame plans so Catalyst and adaptive execution choose the physical
strategy.

Layout:

* ``sources``   - declared-schema readers and provider body parsers
* ``functions`` - column expressions (pair spelling, validation, hashing)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - jobs over a folder of tables, writing their outputs
* ``streaming`` - Structured Streaming forms of the load and the monitors
"""

__version__ = "0.1.0"
