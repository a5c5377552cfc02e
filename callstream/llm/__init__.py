"""Preparing text corpora for language-model training, on Spark DataFrames.

* ``mixing``     - mix sources to target weights
* ``quality``    - text statistics and risk-controlled quality cutoffs
* ``suffixes``   - remove passages that repeat across documents
* ``simhash``    - near-duplicate groups by fingerprint distance
* ``wordtable``  - tokenize through a table of distinct words, and decode
* ``tokenfiles`` - token-id files with compressed document boundaries
* ``sharding``   - reproducible shuffle into shards
* ``warc``       - web archives with a merged capture index
* ``search``     - exact top-k BM25 search
* ``langid``     - language identification
* ``jobs``       - the named jobs over a data folder

Functions that run on executors are shipped by value, so the package need not
be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
