"""The command line lists and runs jobs."""

import os

from quarry.__main__ import main


def test_word_count_files(spark, tmp_out):
    src, out = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "out")
    spark.createDataFrame([("to be or not to be",)], "value string").write.text(src)
    assert main(["word-count", src, out]) == 0
    lines = sorted(r[0] for r in spark.read.text(out).collect())
    assert lines == ["be\t2", "not\t1", "or\t1", "to\t2"]
