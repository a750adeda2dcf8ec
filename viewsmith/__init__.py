"""viewsmith: keep denormalized analytics tables current as their sources change.

Two source models are supported out of the box:

* the *order model* (customers, products, shop_orders, order_items) synced into
  an append-only analytics target by a high-water mark, and
* the *chain model* (chain_a <- chain_b <- chain_c <- chain_d <- chain_e) kept as a
  joined view that is refreshed from a log of changed keys.

Everything is expressed with the public DataFrame, SQL and Structured Streaming
APIs. Library functions take DataFrames or folder paths and return DataFrames;
writers go through :class:`viewsmith.sources.store.TableStore`, which publishes
each change as one atomic commit on plain Parquet.
"""

__version__ = "0.1.0"
