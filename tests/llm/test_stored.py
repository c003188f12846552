"""Intermediate tables keep their rows and leave no shuffle files behind."""

import time

from gridmix.llm.stored import SHUFFLE_CLEANUP, stored


def test_shuffle_files_of_a_stored_table_are_deleted(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        files = disk.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before, setting = shuffle_files(), spark.conf.get(SHUFFLE_CLEANUP, None)
    table = stored(spark.range(10_000).repartition(5, "id"), "numbers")
    until = time.time() + 10
    while (left := shuffle_files() - before) and time.time() < until:
        time.sleep(0.1)
    assert not left
    assert table.distinct().count() == 10_000
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
