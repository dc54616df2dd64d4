"""Tables updated incrementally by Structured Streaming as files arrive in a source directory.

Statistics are revised years after the fact, so data can be arbitrarily late and no watermark could ever evict state.
State is therefore persisted in Parquet tables rather than in the executors' state stores.
"""
