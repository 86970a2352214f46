"""Merging the small files of the request archive."""

from collections import Counter

from quarry.plans.archive import archive_requests, compact_archive, read_archive


def test_compaction_keeps_rows_and_leaves_one_file_a_day(spark, tmp_out):
    rows = [(i % 3 * 86400 + i // 3, None if i % 5 else "u") for i in range(300)] * 2
    requests = spark.createDataFrame(rows, "s long, url string").selectExpr("timestamp_seconds(s) as request_time", "url")
    archive_requests(requests, "requests_of_test", tmp_out)

    def state():
        found = read_archive(spark, "requests_of_test").collect()
        return Counter((r.request_time, r.url) for r in found), {(r.request_day.day, r.file_no) for r in found}

    before, many = state()
    assert len(many) > 3 and before == Counter((r.request_time, r.url) for r in requests.collect())
    for _ in range(2):
        compact_archive(spark, "requests_of_test", tmp_out)
        assert state() == (before, {(1, 0), (2, 0), (3, 0)})
