"""A partitioned Parquet table in which each *unit*, such as a symbol-day, is overwritten as a whole.

    <root>/market=<market>/dataset=<name>/<first level>=<value>/<second level>=<value>/...

Partition values are path-safe labels derived from the rows; the exact values are stored in the files. Each unit is one
partition, except that many symbols share partitions; see :mod:`marketlake.lake.symbol_folders`. Concurrent writers are
not supported.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.domain import MARKETS
from marketlake.folders import (
    Folder,
    ScratchFolder,
    glob_escape,
    create_empty_df,
    read_matching,
)
from marketlake.functions.text import digest_label, symbol_label
from marketlake.lake.symbol_folders import (
    NUM_SHARED_PARTITIONS,
    SYMBOL_PARTITION_COLUMN,
    assign_partitions,
    get_shared_partition,
)
from marketlake.operators.lookup import LookupTable
from marketlake.schemas import to_ddl
from marketlake.session import materialize
from marketlake.sources.landing import LandingFolder, for_each_file

# Up to this many units are selected with a path filter. Larger sets use a semi join.
_MAX_LISTED_UNITS = 5000

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# On mounted disks Hadoop writes a checksum file for every file. Parquet pages already have their own checksums.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def upsert_by_key(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a function for :meth:`Table.merge` that upserts changes, replacing stored rows with the same key."""

    def upsert(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return stored_df.join(changes_df, list(keys), "left_anti").unionByName(
            changes_df.select(stored_df.columns)
        )

    return upsert


def _path(*levels: Column | str) -> Column:
    """Join the values of the given partition columns with slashes."""
    values = (F.col(level) if isinstance(level, str) else level for level in levels)
    return F.concat_ws(
        "/",
        *(F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION)) for value in values),
    )


def _filter_by_paths(df: DataFrame, path: Column, paths: Iterable[str]) -> DataFrame:
    """Keep rows whose ``path`` is in ``paths``. Uses one SQL string because ``isin`` makes a JVM call per value."""
    return (
        df.withColumn("_path", path)
        .where(f"_path IN ({', '.join(map(repr, paths)) or 'NULL'})")
        .drop("_path")
    )


@dataclass(frozen=True)
class _WritePlan:
    """The data for one write.

    ``placed`` holds the rows with their partition columns, plus a null placeholder row per ``cleared`` partition.
    ``only_adds`` means that none of the units exist yet. ``carries_others`` means that the rows include existing rows
    of other units in the same shared partitions.
    """

    placed: DataFrame
    cleared: DataFrame | None = None
    only_adds: bool = False
    carries_others: bool = False


@dataclass(frozen=True)
class Table:
    """A partitioned Parquet table.

    ``levels`` maps partition columns to their expressions, and ``order`` is the sort order within a file.
    ``market`` is set if the table belongs to one market; otherwise it is derived from each row's ``asset_type``.
    Tables with ``large_units`` split a large unit across several files; the others keep each unit in one file.
    ``by_symbol`` names the symbol column, which gives the last partition column, ``symbol_key``, and leads the sort.
    Partition columns are strings, except for ``date``. The first column of ``schema`` must never be null.
    """

    spark: SparkSession
    root: str
    name: str
    schema: str
    levels: Mapping[str, Column]
    order: Sequence[str] = ()
    market: str | None = None
    large_units: bool = False
    by_symbol: str | None = None

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @cached_property
    def _folders(self) -> dict[str, Column]:
        market = F.col("asset_type")
        label = F.when(market.isin(*MARKETS), market).otherwise(digest_label(market))
        top_levels = {
            "market": F.lit(self.market) if self.market else label,
            "dataset": F.lit(self.name),
        }
        return (
            top_levels
            | self.levels
            | (
                {SYMBOL_PARTITION_COLUMN: symbol_label(F.col(self.by_symbol))}
                if self.by_symbol
                else {}
            )
        )

    @property
    def _parent_levels(self) -> list[str]:
        """Partition columns above the unit level. Markets, frequencies and the calendar bound their cardinality."""
        return ["market", "dataset", *list(self._folders)[2:-1]]

    @cached_property
    def _unit_path(self) -> Column:
        """The unit key of a stored row: the partition path it would have if no partitions were shared."""
        if self.by_symbol:
            return _path(*self._parent_levels, self._folders[SYMBOL_PARTITION_COLUMN])
        return _path(*self._folders)

    @cached_property
    def _stored_schema(self) -> str:
        derived_cols = (name for name in self._folders if name not in self.columns)
        return f"{self.schema}, " + to_ddl(
            {name: "date" if name == "date" else "string" for name in derived_cols}
        )

    def read(self, *extra_cols: Column | str, **filters: Collection) -> DataFrame:
        """Read the table, adding ``extra_cols`` such as partition columns.

        ``filters`` maps partition columns to the values to read, as in ``date=days``. Other partitions are pruned.
        ``symbol_key`` takes symbol labels, and also matches them in shared partitions.
        """
        return self._scan(**filters).select(*self.columns, *extra_cols)

    def stored_folders(self, level: str, **filters: Collection) -> set[str]:
        """Return the existing partition values of ``level``, under the parent partitions that match ``filters``."""
        levels = list(self._folders)
        paths = Folder(self.spark, self.root).glob(
            self._pattern(levels[: levels.index(level) + 1], filters)
        )
        return {path.rpartition("=")[2] for path in paths}

    def read_units(self, units: DataFrame) -> DataFrame:
        """Read all stored rows of the units that the rows of ``units`` belong to."""
        return self._scan_units(units).select(self.columns)

    def replace(
        self,
        df: DataFrame,
        emptied: DataFrame | None = None,
        sizes: DataFrame | None = None,
    ) -> None:
        """Overwrite the units in ``df`` and clear those in ``emptied``. Other units are unchanged.

        New units are appended to a shared partition as additional files. Replacing an existing one rewrites the whole
        partition, which is staged first so that an interrupted write cannot lose its other units.

        A table partitioned by symbol evaluates ``df`` an extra time to count its rows, unless ``sizes`` is given: one
        row per unit, belonging to that unit and holding its ``n_rows``.
        """
        self.finish_commits()
        plan = self._plan(df, emptied, sizes)
        if plan.carries_others:
            self._commit(plan, uuid.uuid4().hex)
        elif plan.only_adds:
            self._save(plan.placed, "append")
        else:
            self._publish(plan.placed)
            self._drop_placeholders(plan.cleared)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        commit_id: str | None = None,
        also: DataFrame | None = None,
    ) -> None:
        """Upsert by rewriting the units in ``changes_df`` and ``also`` as ``merge_fn(stored_df, changes_df)``.

        The result is fully staged before any unit is overwritten, so an interrupted merge loses no data:
        the next write completes it. Merges are idempotent per ``commit_id``.

        A merge into new partitions, such as a backfill, puts no existing data at risk and skips staging. If it is
        interrupted, retry it before any other write, as a streaming query does.
        """
        commit_id = commit_id or uuid.uuid4().hex
        self.finish_commits()
        if self._commits.has(f"done/{commit_id}"):
            return
        affected_df = (
            changes_df
            if also is None
            else changes_df.unionByName(also, allowMissingColumns=True)
        )
        # If this commit already started, any data in its partitions is its own partial output.
        is_retry = self._commits.has(f"begun/{commit_id}")
        stored_df = (
            create_empty_df(self.spark, self.schema)
            if is_retry
            else self.read_units(affected_df)
        )
        merged_df = merge_fn(stored_df, changes_df)
        emptied = None
        if not stored_df.inputFiles():
            self._commits.touch(f"begun/{commit_id}")
            self._publish(self._plan(merged_df, None, carry=False).placed)
            self._commits.touch(f"done/{commit_id}")
            return
        if also is not None:
            merged_df = materialize(merged_df)
            emptied = self.units_without(affected_df, merged_df)
        self._commit(self._plan(merged_df, emptied), commit_id)

    def finish_commits(self) -> None:
        """Complete any commit that was fully staged but interrupted while being published."""
        for marker in self._commits.glob("staged/*/_SUCCESS"):
            staging_path = posixpath.dirname(marker)
            commit_id = ScratchFolder.label_of(staging_path)
            if not self._commits.has(f"done/{commit_id}"):
                self._apply(staging_path, commit_id)

    def units_without(self, units: DataFrame, df: DataFrame) -> DataFrame:
        """Return the rows of ``units`` whose unit has no rows in ``df``."""
        unit_key = F.struct(
            *(level.alias(name) for name, level in self._folders.items())
        ).alias("unit")
        return (
            units.select("*", unit_key)
            .join(df.select(unit_key).distinct(), "unit", "left_anti")
            .drop("unit")
        )

    @property
    def _commit_root(self) -> str:
        return f"{self.root}/_commits/{self.market or 'all'}-{self.name}"

    @cached_property
    def _commits(self) -> Folder:
        return Folder(self.spark, self._commit_root)

    def _commit(self, plan: _WritePlan, commit_id: str) -> None:
        staging_dir = ScratchFolder(
            self.spark, f"{self._commit_root}/staged", commit_id
        )
        plan.placed.write.option(_SUCCESS_MARKER_CONF, "true").parquet(
            staging_dir.location
        )
        self._apply(staging_dir.location, commit_id)
        self._drop_placeholders(plan.cleared)
        staging_dir.discard()

    def _apply(self, staging_path: str, commit_id: str) -> None:
        self._publish(
            self.spark.read.schema(self._stored_schema).parquet(
                glob_escape(staging_path)
            )
        )
        self._commits.touch(f"done/{commit_id}")

    def _pattern(self, levels: Sequence[str], filters: Mapping[str, Collection]) -> str:
        patterns = {"market": self.market or "*", "dataset": self.name}
        patterns |= {
            level: "{" + ",".join(map(str, values)) + "}"
            for level, values in filters.items()
        }
        return "/".join(f"{level}={patterns.get(level, '*')}" for level in levels)

    def _scan(self, **filters: Collection) -> DataFrame:
        """Scan matching partitions. Only parent levels are globbed; Spark lists the last, largest one in parallel."""
        pattern = self._pattern(self._parent_levels, filters)
        reader = self.spark.read.format("parquet").option("basePath", self.root)
        stored_df = read_matching(
            self.spark, reader, self.root, pattern, self._stored_schema
        )
        for level in filters.keys() - self._parent_levels:
            values = list(filters[level])
            if self.by_symbol and level == SYMBOL_PARTITION_COLUMN:
                stored_df = stored_df.where(self._folders[level].isin(*values))
                values += [get_shared_partition(F.lit(label)) for label in values]
            stored_df = stored_df.where(F.col(level).isin(*values))
        return stored_df.where(F.isnotnull(self.columns[0]))

    def _scan_units(self, units: DataFrame) -> DataFrame:
        if not self.stored_folders("dataset"):
            return self._scan()
        parent_path = _path(*self._parent_levels)
        unit_path = _path(*self._folders)
        shared_path = (
            _path(parent_path, get_shared_partition(_path(SYMBOL_PARTITION_COLUMN)))
            if self.by_symbol
            else unit_path
        )
        labels_df = units.select(
            *(label.alias(level) for level, label in self._folders.items())
        ).distinct()
        paths_df = labels_df.select(
            parent_path.alias("parent"),
            unit_path.alias("_unit"),
            shared_path.alias("shared"),
        )
        path_rows = paths_df.take(_MAX_LISTED_UNITS + 1)
        if len(path_rows) > _MAX_LISTED_UNITS:
            unit_lookup = LookupTable(
                paths_df.drop("shared"), parents="collect_set(parent)"
            )
            stored_df = self._scan(**self._parents_of(unit_lookup.totals["parents"]))
            return stored_df.join(
                unit_lookup.side.select("_unit"),
                self._unit_path == F.col("_unit"),
                "left_semi",
            )
        stored_df = self._scan_folders(
            {row[column] for row in path_rows for column in ("_unit", "shared")}
        )
        return _filter_by_paths(
            stored_df, self._unit_path, (row["_unit"] for row in path_rows)
        )

    def _scan_folders(self, paths: Collection[str]) -> DataFrame:
        return _filter_by_paths(
            self._scan(**self._parents_of(paths)), _path(*self._folders), paths
        )

    def _parents_of(self, paths: Collection[str]) -> dict[str, set[str]]:
        return {
            level: {path.split("/")[i] for path in paths}
            for i, level in enumerate(self._parent_levels)
        }

    def _plan(
        self,
        df: DataFrame,
        emptied: DataFrame | None,
        sizes: DataFrame | None = None,
        carry: bool = True,
    ) -> _WritePlan:
        """Plan a write that replaces the units in ``df``. ``carry=False`` assumes their partitions hold no others."""
        output_df = df.select(self.columns).withColumns(self._folders)
        if (
            not self.by_symbol
            or not (units := self._locate(df, emptied, sizes)).totals["any_shared"]
        ):
            return self._clearing(output_df, emptied)
        dedicated_units = LookupTable(
            units.rows.where("own").select(_path("parent", "label").alias("_unit"))
        )
        partition = F.when(
            F.isnull("_unit"), get_shared_partition(_path(SYMBOL_PARTITION_COLUMN))
        ).otherwise(F.col(SYMBOL_PARTITION_COLUMN))
        output_df = output_df.join(
            dedicated_units.side, _path(*self._folders) == F.col("_unit"), "left"
        )
        if self.large_units and self.order:
            # A hot symbol can be larger than all shared partitions combined, so salt it across as many tasks as they use.
            salt = F.pmod(F.xxhash64(*self.order), F.lit(NUM_SHARED_PARTITIONS))
            output_df = output_df.withColumn(
                "_piece", F.when(F.isnotnull("_unit"), salt)
            )
        output_df = output_df.withColumn(SYMBOL_PARTITION_COLUMN, partition).drop(
            "_unit"
        )
        if not (carry and units.totals["revisited"]):
            return self._clearing(output_df, emptied)
        stored_df = self._scan_folders(units.totals["revisited"]).withColumn(
            "_unit", self._unit_path
        )
        target_units_df = units.side.select(_path("parent", "label").alias("_unit"))
        if (
            not units.totals["any_existed"]
            and stored_df.join(target_units_df, "_unit", "left_semi").isEmpty()
        ):
            return _WritePlan(output_df, only_adds=True)
        unchanged_df = stored_df.join(target_units_df, "_unit", "left_anti").select(
            output_df.drop("_piece").columns
        )
        if emptied is not None:
            emptied = self._outside_refilled_folders(emptied, units)
        return self._clearing(
            output_df.unionByName(unchanged_df, allowMissingColumns=True),
            emptied,
            carries_others=True,
        )

    def _outside_refilled_folders(
        self, emptied: DataFrame, units: LookupTable
    ) -> DataFrame | None:
        """Return the ``emptied`` units whose partition may end up empty, or None. The overwrite removes the rest."""
        emptied_df = emptied.withColumn("_unit", _path(*self._folders.values()))
        partition = F.when(F.col("own"), F.col("label")).otherwise(
            get_shared_partition(F.col("label"))
        )
        locations_df = units.rows.select(
            _path("parent", "label").alias("_unit"),
            _path("parent", partition).alias("_folder"),
        )
        rewritten_df = (
            locations_df.join(emptied_df.select("_unit"), "_unit", "left_anti")
            .select("_folder")
            .distinct()
        )
        units_to_clear = LookupTable(
            locations_df.join(F.broadcast(rewritten_df), "_folder", "left_anti").select(
                "_unit"
            )
        )
        return (
            None
            if units_to_clear.is_empty
            else emptied_df.join(units_to_clear.side, "_unit", "left_semi").drop(
                "_unit"
            )
        )

    def _locate(
        self, df: DataFrame, emptied: DataFrame | None, sizes: DataFrame | None
    ) -> LookupTable:
        """Assign each unit a dedicated or shared partition, and collect the shared ones that may already hold rows."""
        key_cols = [
            self.by_symbol,
            *(self._folders[level].alias(level) for level in self._parent_levels),
        ]
        keys = (
            df.select(*key_cols, F.lit(1).alias("n_rows"))
            if sizes is None
            else sizes.select(*key_cols, "n_rows")
        )
        if emptied is not None:
            keys = keys.union(emptied.select(*key_cols, F.lit(1)))
        unit_cols = _path(*self._parent_levels).alias("parent"), _path(
            self._folders[SYMBOL_PARTITION_COLUMN]
        ).alias("label")
        units = (
            keys.groupBy(keys.columns[:-1])
            .agg(F.sum("n_rows").alias("n_rows"))
            .select(*unit_cols, "n_rows")
        )
        partitions_df = create_empty_df(self.spark, "parent string, label string")
        if self.stored_folders("dataset"):
            unit_counts = LookupTable(units, parents="collect_set(parent)")
            units = unit_counts.rows
            partitions_df = self._symbol_folders(unit_counts.totals["parents"])
        shared_partition = F.when(
            F.expr("crowded AND NOT own"), get_shared_partition(F.col("label"))
        )
        return LookupTable(
            assign_partitions(units, partitions_df)
            .withColumn("shared", shared_partition)
            .drop("crowded"),
            any_shared="bool_or(NOT own)",
            any_existed="bool_or(existed)",
            revisited="collect_set(concat(parent, '/', shared))",
        )

    def _symbol_folders(self, parents: Collection[str]) -> DataFrame:
        levels = list(self._folders)
        paths = Folder(self.spark, self.root).glob(
            self._pattern(levels, self._parents_of(parents))
        )
        partitions = [
            [name.partition("=")[2] for name in path.split("/")[-len(levels) :]]
            for path in paths
        ]
        columns = {
            "parent": ["/".join(values[:-1]) for values in partitions],
            "label": [values[-1] for values in partitions],
        }
        return self.spark.createDataFrame(
            pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))
        )

    def _clearing(
        self,
        output_df: DataFrame,
        emptied: DataFrame | None,
        carries_others: bool = False,
    ) -> _WritePlan:
        """Build a plan that clears the partitions holding ``emptied`` units, unless other rows are written to them."""
        if emptied is not None and self.stored_folders("dataset"):
            partitions_df = self._scan_units(emptied).select(*self._folders).distinct()
            to_clear = LookupTable(partitions_df)
            if carries_others and not to_clear.is_empty:
                partition_path = _path(*self._folders)
                rewritten_df = _filter_by_paths(
                    output_df,
                    partition_path,
                    (
                        path
                        for (path,) in to_clear.rows.select(partition_path).collect()
                    ),
                )
                to_clear = LookupTable(
                    to_clear.rows.subtract(
                        rewritten_df.select(*self._folders).distinct()
                    )
                )
            if not to_clear.is_empty:
                output_df = output_df.unionByName(
                    to_clear.rows, allowMissingColumns=True
                )
                return _WritePlan(
                    output_df, to_clear.rows, carries_others=carries_others
                )
        return _WritePlan(output_df, carries_others=carries_others)

    def _drop_placeholders(self, cleared_df: DataFrame | None) -> None:
        """Rewrite the files of cleared partitions without their null placeholder rows.

        The placeholders are needed because dynamic partition overwrite only replaces partitions that receive rows.
        If a run is interrupted before this step, :meth:`read` still filters them out.
        """
        if cleared_df is None:
            return
        lake = LandingFolder(self.spark, self.root)

        def truncate_files(partition: dict) -> Iterator[dict]:
            for name in lake.files_in(partition["folder"], ".parquet"):
                with lake.open(name) as placeholder:
                    pq.write_table(
                        pq.read_schema(placeholder).empty_table(),
                        buffer := pa.BufferOutputStream(),
                    )
                lake.put(name, [buffer.getvalue()])
            yield partition

        partition_dir = F.concat_ws(
            "/", *(F.concat(F.lit(f"{level}="), level) for level in self._folders)
        )
        for_each_file(
            cleared_df.select(partition_dir.alias("folder")),
            truncate_files,
            "folder string",
        ).count()

    def _publish(self, df: DataFrame) -> None:
        self._save(df, "overwrite")

    def _save(self, df: DataFrame, mode: str) -> None:
        partition_cols = list(self._folders)
        target_path = self.root
        if self.market and self.by_symbol:
            # These partition columns are constant, so they would only add cost to the shuffle and each sort comparison.
            df = df.drop("market", "dataset")
            partition_cols = partition_cols[2:]
            target_path = f"{self.root}/market={self.market}/dataset={self.name}"
        sort_cols = [self.by_symbol, *self.order] if self.by_symbol else self.order
        # Spark's writer drops our sort if it can infer that a partition column is constant. A generator prevents that.
        df = df.select(
            *df.drop(*partition_cols).columns,
            F.inline(F.array(F.struct(*partition_cols))),
        )
        keys = [*partition_cols, "_piece"] if "_piece" in df.columns else partition_cols
        shuffled_df = (
            df.hint("rebalance", *keys).drop("_piece")
            if self.large_units
            else df.repartition(*partition_cols)
        )
        (
            shuffled_df.sortWithinPartitions(*partition_cols, *sort_cols)
            .write.mode(mode)
            .options(partitionOverwriteMode="dynamic", **NO_CHECKSUM_OPTIONS)
            .partitionBy(*partition_cols)
            .parquet(target_path)
        )
