"""Atomic, idempotent commits to a directory of tables.

Data is written by Spark's own writers. Each commit attempt writes to new ``<table>/commit=<id>``
directories, then publishes a small numbered manifest in ``_commits`` that lists the directories of
every table. Readers use the latest manifest, so they never see an interrupted write. Concurrency
is optimistic: of two concurrent writers, the second to finish fails and changes nothing.
"""

import bisect
import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillroll.operators.sieve import split_by_bloom_filter
from tillroll.storage import folders

COMMIT = "commit"
# Tiered compaction merges this many directories of one tier into one of the next. Both write
# amplification and a table's directory count then grow logarithmically with the number of commits.
FOLDERS_PER_TIER = 8

_DIGITS = 10
_REMOVED = "_removed"


class _Part(NamedTuple):
    commit: str
    is_upsert: bool = False
    tier: int = 0


@dataclass
class _Table:
    parts: list[_Part] = field(default_factory=list)
    schema: dict | None = None
    keys: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)

    def __post_init__(self):
        self.parts = [_Part(*part) for part in self.parts]


class Store:
    """A directory of tables that are updated together through atomic, labelled commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def has_commit(self, label: str) -> bool:
        """Return whether a commit with this label has completed."""
        attempt_ids = folders.names(self.spark, self._attempts(label))
        return any(
            self._manifest(int(id_[:_DIGITS])).get("commit") == id_
            for id_ in attempt_ids
        )

    def has_table(self, name: str) -> bool:
        """Return whether any completed commit wrote this table."""
        return name in self._tables(self._next_number())

    def folders(self, name: str) -> list[str]:
        """Return the table's active data directories. Any others on disk are no longer read."""
        return [self._folder(name, part) for part in self._table(name).parts]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a Parquet table. Later commits do not affect the result."""
        return self._read(name, self._table(name))

    @contextmanager
    def commit(self, label: str) -> Iterator["Commit"]:
        """Stage writes and commit them atomically when the block exits without an error.

        Raises ``FileExistsError`` if another commit has completed since the block was entered.
        """
        version = self._next_number()
        attempt_id = f"{version:0{_DIGITS}d}-{uuid.uuid4().hex[:12]}"
        tables = self._tables(version)
        yield Commit(self, attempt_id, tables)
        folders.write_text(self.spark, f"{self._attempts(label)}/{attempt_id}", "")
        manifest = {
            "commit": attempt_id,
            "tables": {name: asdict(t) for name, t in tables.items()},
        }
        folders.publish_text(
            self.spark, self._manifest_path(version), json.dumps(manifest)
        )

    def compact(self) -> None:
        """Rewrite each Parquet table into a single directory, avoiding the merge-on-read join."""
        with self.commit("compact") as commit:
            for name, table in commit._tables.items():
                if table.schema and len(table.parts) > 1:
                    commit.replace(name, commit.read(name), table.partition_by)

    def _attempts(self, label: str) -> str:
        return f"{self.path}/_commits/labels/label={quote(label, safe='')}"

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/_commits/{number:0{_DIGITS}d}.json"

    def _is_free(self, number: int) -> bool:
        return not folders.exists(self.spark, self._manifest_path(number))

    def _next_number(self) -> int:
        """Find the next manifest number by exponential search, as listing them would not scale."""
        upper = 0
        while not self._is_free(upper):
            upper = 2 * upper + 1
        return bisect.bisect_left(
            range(upper), True, lo=(upper + 1) // 2, key=self._is_free
        )

    def _manifest(self, number: int) -> dict:
        if number < 0 or self._is_free(number):
            return {}
        return json.loads(folders.read_text(self.spark, self._manifest_path(number)))

    def _tables(self, before: int) -> dict[str, _Table]:
        tables = self._manifest(before - 1).get("tables", {})
        return {name: _Table(**table) for name, table in tables.items()}

    def _table(self, name: str) -> _Table:
        tables = self._tables(self._next_number())
        if name not in tables:
            raise FileNotFoundError(f"{self.path} holds no complete table {name!r}")
        return tables[name]

    def _folder(self, name: str, part: _Part) -> str:
        return f"{self.path}/{name}/{COMMIT}={part.commit}"

    def _scan(
        self,
        name: str,
        table: _Table,
        parts: Sequence[_Part],
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        schema = (
            StructType.fromJson(table.schema)
            .add(_REMOVED, "boolean")
            .add(COMMIT, "string")
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{name}"
        )
        paths = [self._folder(name, part) for part in parts]
        if partitions is not None:
            candidates = (
                f"{path}/{table.partition_by[0]}={value}"
                for path in paths
                for value in partitions
            )
            paths = [path for path in candidates if folders.exists(self.spark, path)]
        return reader.parquet(*paths).select(schema.names)

    def _read(
        self, name: str, table: _Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        rows = self._scan(name, table, table.parts, partitions)
        if upsert_parts := [part for part in table.parts[1:] if part.is_upsert]:
            changes = self._scan(name, table, upsert_parts)
            if table.partition_by:
                # Most historical rows are unchanged, so keep them out of the join's shuffle.
                candidates, unchanged = split_by_bloom_filter(rows, changes, table.keys)
                rows = unchanged.unionByName(
                    _drop_superseded_rows(candidates, changes, table.keys)
                )
            else:
                rows = _drop_superseded_rows(rows, changes, table.keys)
        return rows.filter(col(_REMOVED).isNull()).drop(COMMIT, _REMOVED)


class Commit:
    """The staged writes of one commit. Each table may be written at most once."""

    def __init__(self, store: Store, attempt_id: str, tables: dict[str, _Table]):
        self._store = store
        self._attempt = attempt_id
        self._tables = tables

    def has_table(self, name: str) -> bool:
        """Return whether this commit or an earlier one wrote the table."""
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return the table's data directories, including staged ones. Empty for a new table."""
        return [
            self._store._folder(name, part)
            for part in self._tables.get(name, _Table()).parts
        ]

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, including the writes staged in this commit.

        ``partitions`` prunes the scan to these values of the first partition column, without
        listing any other partition.
        """
        return self._store._read(name, self._tables[name], partitions)

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table."""
        folders.create_folder(self._store.spark, f"{self._store.path}/{name}")
        self._tables[name] = _Table(schema=schema.jsonValue())

    def add_folder(self, name: str) -> str:
        """Register a data directory and return its path. The caller writes to it, in any format."""
        return self._add(name, _Part(self._attempt))

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        fold: bool = False,
    ) -> None:
        """Append rows to a table. ``fold`` enables tiered compaction, for many small appends."""
        self._write(name, rows, partition_by, _Part(self._attempt), fold)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        regroup: bool = True,
    ) -> None:
        """Overwrite the table with ``rows``. ``regroup=False`` skips the pre-write rebalance."""
        self._write(
            name, rows, partition_by, _Part(self._attempt), fold=False, regroup=regroup
        )
        del self._tables[name].parts[:-1]

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same keys (null-safe match).

        Existing rows matching the keys in ``removed`` are deleted. Only the changes are written,
        regardless of table size. Rows appended later do not replace existing rows.
        """
        self._tables.setdefault(name, _Table()).keys = list(keys)
        if removed is not None:
            tombstones = removed.select(*keys, lit(True).alias(_REMOVED))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        self._write(
            name, rows, partition_by, _Part(self._attempt, is_upsert=True), fold=True
        )

    def _add(self, name: str, part: _Part) -> str:
        table = self._tables.setdefault(name, _Table())
        if any(existing.commit == part.commit for existing in table.parts):
            raise ValueError(f"Table {name!r} was already written in this commit")
        table.parts.append(part)
        return self._store._folder(name, part)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        part: _Part,
        fold: bool,
        regroup: bool = True,
    ) -> None:
        table = self._tables.setdefault(name, _Table())
        table.schema = rows.drop(_REMOVED).schema.jsonValue()
        table.partition_by = list(partition_by)
        # Tiered compaction skips the first directory, which may hold the full history.
        to_compact, n_peers = [], FOLDERS_PER_TIER - 1
        while (
            fold
            and [peer[1:] for peer in table.parts[1:][-n_peers:]]
            == [part[1:]] * n_peers
        ):
            to_compact += table.parts[-n_peers:]
            del table.parts[-n_peers:]
            part = part._replace(tier=part.tier + 1)
        if to_compact:
            rows = self._store._scan(name, table, to_compact).unionByName(
                rows.withColumn(COMMIT, lit(part.commit)), allowMissingColumns=True
            )
            if part.is_upsert:
                rows = _drop_superseded_rows(rows, rows, table.keys)
        if (partition_by and regroup) or to_compact:
            rows = rows.drop(COMMIT).hint("rebalance", *partition_by)
        rows.write.partitionBy(*partition_by).parquet(self._add(name, part))


def _drop_superseded_rows(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the rows whose key occurs in a later commit of ``changes``."""
    latest_commits = changes.groupBy(*[col(key).alias(f"_{key}") for key in keys]).agg(
        F.max(COMMIT).alias("_newest")
    )
    keys_match = [col(key).eqNullSafe(col(f"_{key}")) for key in keys]
    return rows.join(
        latest_commits, [*keys_match, col(COMMIT) < col("_newest")], "left_anti"
    )
