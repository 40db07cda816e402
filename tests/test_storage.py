"""How intermediate tables are written to the shared folder."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tickframe.session import materialize


def test_stored_doubles_have_no_dictionary(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 2).cast("int").alias("flag"), (F.col("id") / 7).alias("value"))
    stored = materialize(rows, "stored_doubles")
    assert stored.exceptAll(rows).count() == 0 and stored.count() == 1000
    for file in stored.inputFiles():
        groups = pq.ParquetFile(file.removeprefix("file:").replace("///", "/")).metadata.row_group(0)
        columns = {groups.column(i).path_in_schema: groups.column(i).has_dictionary_page for i in range(3)}
        assert columns["flag"] and not columns["value"]
