"""feedlens: trend, author and sentiment analytics for short social posts on Spark.

Given one or more tracked words, feedlens reports post volume over time, author
counts, the keywords and hashtags that appear alongside each word, and the
positive/negative share measured by a TF-IDF + Naive Bayes classifier trained on
labelled text.  The same operators serve stored tables (batch) and live feeds
(Structured Streaming).

Layout:
    sources/    table readers, JSON feed parsing, framed socket text, labelled corpus
    functions/  column expressions: text cleaning, tokenising, run settings, windows
    operators/  DataFrame -> DataFrame building blocks (filters, counts, rankings, model)
    plans/      whole jobs: tracking report, training, ingestion, report storage
    streaming/  Structured Streaming forms of the jobs
    jobs        one entry point per job, taking (spark, data_dir)
"""

import sys

from pyspark import cloudpickle

# Python functions that run on executors (pandas UDFs, grouped-map functions) are
# shipped by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
