"""tidewater: batch and streaming analytics jobs written as Spark DataFrame plans.

The package is organised by role:

* ``sources``   - readers and writers (text, CSV, JSON lines, columnar, libsvm, images,
                  zip archives, JDBC, message logs).
* ``functions`` - reusable column expressions (tokenizers, lenient casts, character counts).
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, profiling, joins,
                  text statistics, game analytics, document updates, statistics, ML).
* ``plans``     - complete jobs over named tables, each a function of (spark, table_dir).
* ``streaming`` - Structured Streaming sources, stateful operators and sinks.
"""

__all__ = ["session"]
