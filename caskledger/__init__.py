"""caskledger: a Spark-native sales warehouse for a beverage distributor.

The package loads raw feeds (pipe, semicolon, tab and quoted CSV files, XML
customer records, Parquet extracts) into typed, constraint-checked dimension
and fact tables, builds a holiday-aware calendar, prices invoice lines as of
their invoice date, purges invoices that cannot be priced, picks the best
eligible discount and stores payable totals.  Every job is a DataFrame plan
that Spark optimises and runs in parallel; no step gathers a fact table on
the Spark driver.

Layout:

* ``sources``   - readers and writers for the feeds and warehouse tables.
* ``functions`` - column expressions (parsing, trimming, money arithmetic).
* ``operators`` - reusable table operators (as-of and interval joins, dense
  ids, key checks, update and delete as new tables).
* ``plans``     - the warehouse jobs and reports built from the operators.
* ``streaming`` - Structured Streaming versions of the intake and settlement.
"""

__version__ = "0.1.0"
