"""Tables in the shared folder."""

from __future__ import annotations

from feedpulse.llm.tables import stored


def shuffle_files(spark) -> int:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum("shuffle_" in files.apply(i).getName() for i in range(files.size()))


def test_stored_tables_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = stored(spark.range(1000).repartition(4, "id"))
    assert shuffle_files(spark) <= before
    assert rows.count() == 1000
