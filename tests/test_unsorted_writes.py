import pytest

from yardbook.session import MAX_OPEN_FILES, allow_unsorted_writes

MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize(("own", "after"), [(0, MAX_OPEN_FILES), (5, 5)])
def test_sets_max_file_writers_unless_already_configured(spark, configure, own, after):
    configure(MAX_FILE_WRITERS_CONF, own)
    allow_unsorted_writes(spark)
    assert int(spark.conf.get(MAX_FILE_WRITERS_CONF)) == after
