"""marketmood: post-sentiment and market-price analytics on Spark.

The library cleans scraped post and minute-bar history, decodes JSON message
topics, scores post text with a lexicon, aggregates engagement and prices over
event-time windows, correlates the series at several time scales, ranks the
newest and most engaging posts, and archives the results.  Every job is a
DataFrame or Structured Streaming plan; transforms take and return DataFrames
so the same code serves batch and streaming input.
"""

__version__ = "0.1.0"
