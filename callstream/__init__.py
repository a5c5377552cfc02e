"""callstream: call-record stream analytics on Spark DataFrames.

Every job is a plain ``DataFrame -> DataFrame`` function that works on batch
input and, where it makes sense, on a streaming DataFrame of the same schema.
Sub-packages:

* ``sources``   - typed readers for the raw feeds (text lines, CSV, message topic,
                  generated calls) and the line-layout parser.
* ``operators`` - filters, projections, event-time windows, watermarks and late
                  data, running aggregates and changelogs, word splitting.
* ``functions`` - user-supplied map / filter / key / flat-map / reduce /
                  accumulator / window-process functions.
* ``sinks``     - folder, JDBC and key-value hash writers with idempotent retries.
* ``streaming`` - Structured Streaming forms of the jobs, with checkpoints.
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
