import pytest

from tests.llm.support import uses_python_udf
from tillroll.llm import linking, sieve


@pytest.fixture
def small_tiles(monkeypatch, as_on_a_cluster):
    """Force large-group code paths on small groups, with a saturated sieve prefilter."""
    monkeypatch.setattr(linking, "TILE_ROWS", 4)
    monkeypatch.setattr(linking, "PAIRS_PER_PIECE", 5)
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 3)


@pytest.fixture
def only_built_in_functions(spark, monkeypatch):
    """Fail if any intermediate DataFrame written to storage uses a Python UDF."""
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def checked_write(df):
        assert not uses_python_udf(df)
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(checked_write))
