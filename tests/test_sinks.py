import csv
import io
import itertools

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.support import make_lines_df, line, rows, snapshot_files
from tillroll.sinks.staging import stage_once


def parts(folder):
    """Return the records of each CSV file, parsed with Python's csv module."""
    contents = (path.read_bytes().decode() for path in sorted(folder.glob("*.csv")))
    return [list(csv.reader(io.StringIO(content, newline=""))) for content in contents]


def test_staging_reuses_only_complete_output(spark, tmp_path):
    folder = tmp_path / "staged"
    initial_df = make_lines_df(spark, [line(), line()])
    staged = stage_once(initial_df, str(folder))
    assert (staged.action, rows(staged.rows)) == ("written", rows(initial_df))

    files_before = snapshot_files(folder)
    staged = stage_once(spark.range(5), str(folder))
    assert (staged.action, staged.rows.dtypes) == ("reused", initial_df.dtypes)
    assert snapshot_files(folder) == files_before

    (folder / "_SUCCESS").unlink()
    staged = stage_once(spark.range(5), str(folder))
    assert (staged.action, staged.rows.count()) == ("rewritten", 5)
    assert not snapshot_files(folder, "part-*").keys() & files_before.keys()


def test_failed_write_is_not_treated_as_complete(spark, tmp_path):
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        stage_once(failing_df, str(tmp_path))
    assert stage_once(spark.range(3), str(tmp_path)).rows.count() == 3
