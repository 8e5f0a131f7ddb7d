"""Keep the three session query tables current as event CSV files arrive.

Each micro-batch appends its keyed rows, with the ``source_file`` and ``ts`` that
order writes, to a batch log. The tables are last-write-wins reductions of the log,
so they equal the batch definitions whatever the arrival order, and a replayed batch
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
