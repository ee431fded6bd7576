"""Parquet tables with atomic commits.

Overwriting Parquet in place loses data if the job fails midway, and a partial append is
indistinguishable from a complete one. Each write is therefore staged in a new folder and committed
by publishing a small, versioned manifest of the table's current folders. Files are never deleted;
``unused_writes`` lists what is safe to clean up. A table supports one writer at a time.
"""

import dataclasses
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from touchline import schemas
from touchline.bundles import Seasons, of_seasons
from touchline.operators.ids import block_of, max_ids_per_block
from touchline.operators.ranking import keep_last
from touchline.runtime import (
    broadcast_if_small,
    materialize,
    tune_shuffle_partitions,
    temporary_steps,
)
from touchline.sources.filesystem import Directory, exact_path, resolve_hadoop_path

VERSION = "table_version"
FILE = "table_file"
SEASON_FOLDER = "season_folder"
OTHER_SEASONS = "_other"
LEFTOVERS = "_leftover"
SAFE_LABEL_PATTERN = "[0-9a-z-]{1,32}"

# A selection of table files, identified by ``file_key``. None selects all files.
Files = Collection[str] | None


def with_season_folder(
    df: DataFrame, expected_seasons: Sequence[str] = ()
) -> DataFrame:
    """Add the season partition column. Labels unsafe as directory names share one partition.

    ``expected_seasons`` are validated once on the driver; other labels are checked per row.
    """
    is_safe = F.col("season").rlike(rf"\A{SAFE_LABEL_PATTERN}\z")
    if safe_labels := [
        label
        for label in expected_seasons
        if label and re.fullmatch(SAFE_LABEL_PATTERN, label)
    ]:
        is_safe = F.col("season").isin(safe_labels) | is_safe
    # Unless Spark knows the column is non-nullable, it rebuilds each row before writing it.
    partition = F.coalesce(F.when(is_safe, F.col("season")), F.lit(OTHER_SEASONS))
    return df.withColumn(SEASON_FOLDER, partition)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(1).limit(0).select().to(schema.toNullable())


def file_key() -> Column:
    """Return the last three path segments of ``FILE``, a key independent of the table location."""
    return F.substring_index(F.regexp_replace(FILE, "/+", "/"), "/", -3)


def _file_key(uri: str) -> str:
    return "/".join(re.split("/+", uri)[-3:])


def collect_file_keys(located: DataFrame) -> set[str]:
    """Collect the distinct file keys of rows returned by ``Table.located``."""
    return {_file_key(uri) for (uri,) in located.select(FILE).distinct().collect()}


def _build_delete_join(keys_df: DataFrame) -> tuple[DataFrame, Column]:
    """Return the lookup DataFrame and join condition that match the rows to delete.

    Row ids are packed into 64-bit bitmaps. This gives the lookup up to 64 times fewer rows, and if
    a shuffle is still needed, rows with adjacent ids stay co-located and compress well.
    """
    if keys_df.dtypes != [("id", "bigint")]:
        conditions = (
            F.col(name) == F.col(f"doomed_{name}") for name in keys_df.columns
        )
        return keys_df.toDF(*(f"doomed_{name}" for name in keys_df.columns)), reduce(
            and_, conditions
        )
    word_index = F.shiftright("id", 6)
    mask = F.expr("shiftleft(1L, int(id & 63))")
    bitmap_df = keys_df.groupBy(word_index.alias("doomed_word")).agg(
        F.bit_or(mask).alias("doomed_bits")
    )
    is_set = F.col("doomed_bits").bitwiseAND(mask) != 0
    return materialize(bitmap_df), (word_index == F.col("doomed_word")) & is_set


@dataclasses.dataclass(frozen=True)
class Folder:
    """A manifest entry for files from one write, covering one ``season`` or any not ``retired``.

    The path is relative to the table, except for attached data, which has no ``version``.
    ``measured`` is set once its ids are included in the manifest's maximum ids. After a partial
    rewrite, each remaining file gets its own entry with its parent (``part_of``) and file ``key``.
    """

    path: str
    version: int | None = None
    season: str | None = None
    retired: Sequence[str] = ()
    measured: bool = False
    part_of: str | None = None
    key: str | None = None

    def may_hold(self, seasons: Seasons) -> bool:
        """Return whether the folder may contain rows for the given seasons."""
        return seasons is None or self.season is None or self.season in seasons

    def without(self, seasons: Collection[str]) -> list["Folder"]:
        """Return the entries that remain after excluding the given seasons."""
        if self.season is None:
            return [
                dataclasses.replace(self, retired=sorted({*self.retired, *seasons}))
            ]
        return [] if self.season in seasons else [self]


@dataclasses.dataclass(frozen=True)
class Manifest:
    """The committed state of a table, including the id of the last micro-batch written."""

    version: int = 0
    exists: bool = False
    batch: int = -1
    folders: Sequence[Folder] = ()
    highest: dict[str, list[int]] = dataclasses.field(default_factory=dict)


def _new_path() -> str:
    return f"data/{uuid.uuid4().hex}"


def _file_name(version: int) -> str:
    return f"{version:010d}.json"


class Table:
    """A Parquet table with a declared schema, partitioned by season if it has that column.

    ``trace`` defines lineage columns that link a row to its source feed. They are stored with the
    declared columns but read only on request. Each file is sorted by the ``sorted_by`` columns to
    enable data skipping. Methods that take a ``batch`` id are idempotent: they do nothing when a
    restarted stream replays that micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        trace: Mapping[str, DataType] | None = None,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._traced = schemas.columns(schema, **(trace or {}))
        self._sorted_by = sorted_by
        self._listings = Directory(spark, f"{path}/listings")
        self._known: Manifest | None = None

    def exists(self) -> bool:
        """Return whether the table has been created and not since dropped."""
        return self._latest().exists

    def create(self) -> "Table":
        """Create an empty table if it does not exist."""
        manifest = self._latest()
        if not manifest.exists:
            self._save(Manifest(manifest.version + 1, exists=True))
        return self

    def drop(self) -> None:
        """Mark the table as dropped if it exists."""
        manifest = self._latest()
        if manifest.exists:
            self._save(Manifest(manifest.version + 1))

    def read(
        self, seasons: Seasons = None, *, traced: bool = False, files: Files = None
    ) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        df = self.scan(self.folders(seasons, files), seasons)
        return df.select((self._traced if traced else self.schema).names)

    def folders(self, seasons: Seasons = None, files: Files = None) -> Sequence[Folder]:
        """Return the table's current folders, optionally filtered by season and file."""
        folders = self._current().folders if files is None else self._divide(files)[0]
        return [folder for folder in folders if folder.may_hold(seasons)]

    def highest_ids(self) -> dict[str, list[int]]:
        """Return the maximum ``id`` and ``match_id`` in each non-empty id block.

        Results are cached in the manifest, so only data written since the last call is scanned.
        """
        manifest = self._current()
        if all(folder.measured for folder in manifest.folders):
            return manifest.highest
        id_cols = [name for name in ("id", "match_id") if name in self.schema.names]
        new_df = self.scan(
            [folder for folder in manifest.folders if not folder.measured]
        )
        max_df = new_df.groupBy(*map(block_of, id_cols)).agg(
            *(F.max(name).alias(name) for name in id_cols)
        )
        ids_df = max_df.unpivot([], id_cols, "name", "value").filter("value > 0")
        maxima = ids_df.groupBy("name", block_of("value")).max("value").collect()
        max_ids = {
            name: max_ids_per_block(
                [
                    *manifest.highest.get(name, ()),
                    *(max_id for col, _, max_id in maxima if col == name),
                ]
            )
            for name in id_cols
        }
        folders = [
            dataclasses.replace(folder, measured=True) for folder in manifest.folders
        ]
        self._save(
            Manifest(manifest.version + 1, True, manifest.batch, folders, max_ids)
        )
        return max_ids

    def unused_writes(self) -> list[str]:
        """List unreferenced write directories, plus files superseded by partial rewrites."""
        managed = [
            folder for folder in self._latest().folders if folder.version is not None
        ]
        referenced = {folder.path for folder in managed}
        referenced |= {"/".join(path.split("/")[:2]) for path in referenced}
        globs = {"data": "*"} | {
            folder.part_of: "*.parquet" for folder in managed if folder.part_of
        }
        written_paths = (
            f"{parent}/{name}"
            for parent, pattern in globs.items()
            for name in Directory(self.spark, f"{self.path}/{parent}").names(pattern)
        )
        return [
            f"{self.path}/{path}" for path in written_paths if path not in referenced
        ]

    def last_batch(self) -> int:
        """Return the id of the last committed micro-batch, or -1 if there is none."""
        return self._current().batch

    def has_batch(self, batch: int | None) -> bool:
        """Return whether this micro-batch is already committed. Only the last can be replayed."""
        last_batch_id = self.last_batch()
        if batch is not None and batch < last_batch_id:
            raise RuntimeError(
                f"{self.path} is ahead of its stream; was the checkpoint lost?"
            )
        return batch == last_batch_id

    def attach(self, path: str) -> None:
        """Register external Parquet data without copying or ever modifying it."""
        self.publish([Folder(path)])

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows to the table."""
        if not self.has_batch(batch):
            self.publish(self.stage(df), batch=batch)

    def replace(
        self, df: DataFrame, seasons: Seasons = None, batch: int | None = None
    ) -> None:
        """Overwrite the given seasons, or the whole table if ``seasons`` is None."""
        if not self.has_batch(batch):
            self.publish(self.stage(df), replacing=seasons, batch=batch)

    def delete(self, keys_df: DataFrame, seasons: Seasons = None) -> None:
        """Delete the rows that match ``keys_df``, optionally only within the given seasons.

        Only files with matching rows are rewritten. They are found by scanning the key columns,
        using Parquet min/max statistics to skip data outside the key range.
        """
        range_cols = [
            name
            for name, dtype in keys_df.dtypes
            if dtype in ("int", "bigint", "string")
        ]
        min_max_exprs = (F.array(F.min(name), F.max(name)) for name in range_cols)
        count, *bounds = keys_df.dropna().agg(F.count("*"), *min_max_exprs).first()
        if not count:
            return
        range_filters = [
            F.col(name).between(*bound) for name, bound in zip(range_cols, bounds)
        ]
        in_seasons = (
            F.lit(True) if seasons is None else F.col("season").isin(list(seasons))
        )
        candidates_df = self.located(seasons).filter(
            reduce(and_, range_filters, in_seasons)
        )
        with temporary_steps(self.spark):
            deletes_df, key_condition = _build_delete_join(keys_df)
            deletes_df, condition = (
                broadcast_if_small(deletes_df),
                key_condition & in_seasons,
            )
            matched_df = candidates_df.join(deletes_df, condition, "left_semi")
            self.rewrite(
                collect_file_keys(matched_df),
                lambda df: df.join(deletes_df, condition, "left_anti"),
            )

    def located(self, seasons: Seasons = None) -> DataFrame:
        """Read all stored columns, plus each row's file URI in the ``FILE`` column."""
        return self.scan(self.folders(), seasons, located=True)

    def rewrite(
        self, files: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given files with ``transform``, skipping any no longer in the table."""
        selected, remaining = self._divide(files)
        if selected:
            df = self.scan(selected)
            tune_shuffle_partitions(df)
            self.publish([*remaining, *self.stage(transform(df))], replacing=None)

    def stage(self, df: DataFrame) -> list[Folder]:
        """Write rows to new folders, which are invisible to readers until published."""
        path, df = _new_path(), self._conform(df)
        if "season" in self.schema.names:
            return self._write_by_season(with_season_folder(df), path)
        self._sorted(df).write.parquet(f"{self.path}/{path}")
        return [Folder(path, self._next_version())]

    def stage_except(
        self, df: DataFrame, leftover_col: str, expected_seasons: Sequence[str] = ()
    ) -> tuple[list[Folder], DataFrame]:
        """Stage rows where the struct ``leftover_col`` is null, and return the other rows' structs.

        A single write produces both outputs, so the upstream plan is evaluated only once.
        ``expected_seasons`` is only a performance hint.
        """
        path, field = _new_path(), df.schema[leftover_col]
        df = with_season_folder(self._conform(df, leftover_col), expected_seasons)
        partition = F.when(F.isnull(leftover_col), F.col(SEASON_FOLDER)).otherwise(
            LEFTOVERS
        )
        written = self._write_by_season(df.withColumn(SEASON_FOLDER, partition), path)
        staged = [folder for folder in written if folder.season != LEFTOVERS]
        if staged == written:
            return staged, empty_dataframe(self.spark, field.dataType)
        reader = self.spark.read.schema(StructType([field]))
        leftover_df = reader.parquet(f"{self.path}/{path}/{SEASON_FOLDER}={LEFTOVERS}")
        return staged, leftover_df.select(f"{leftover_col}.*")

    def publish(
        self,
        staged: Sequence[Folder],
        replacing: Seasons = (),
        batch: int | None = None,
    ) -> None:
        """Commit staged folders to the table, overwriting the seasons in ``replacing``."""
        manifest = self._current()
        existing = [] if replacing is None else manifest.folders
        retained = [entry for folder in existing for entry in folder.without(replacing)]
        last_batch_id = manifest.batch if batch is None else batch
        folders = [*retained, *staged]
        self._save(
            Manifest(
                manifest.version + 1, True, last_batch_id, folders, manifest.highest
            )
        )

    def scan(
        self,
        folders: Sequence[Folder],
        seasons: Seasons = None,
        *,
        located: bool = False,
    ) -> DataFrame:
        """Read all stored columns from the given folders, pruning partitions by season."""
        schema = schemas.columns(self._traced, **{VERSION: schemas.INT})
        path_groups = defaultdict(list)
        for folder in folders:
            if folder.may_hold(seasons):
                is_attached = folder.version is None
                # Attached files may derive partition columns from their parent directory names.
                base_path = folder.part_of if is_attached else None
                path_groups[is_attached, base_path, tuple(folder.retired)].append(
                    self._location(folder)
                )
        scans = []
        for (is_attached, base_path, retired), paths in path_groups.items():
            reader = self.spark.read.schema(schema)
            df = (
                reader.option("basePath", base_path) if base_path else reader
            ).parquet(*paths)
            if located:
                df = df.withColumn(FILE, F.col("_metadata.file_path"))
            if is_attached:
                df = df.withColumn(VERSION, F.lit(None).cast("int"))
            scans.append(df.filter(~F.col("season").isin(*retired)) if retired else df)
        if not scans:
            empty_df = empty_dataframe(self.spark, schema)
            return empty_df.withColumn(FILE, F.lit("")) if located else empty_df
        return of_seasons(reduce(DataFrame.unionByName, scans), seasons)

    def _location(self, folder: Folder) -> str:
        return folder.path if folder.version is None else f"{self.path}/{folder.path}"

    def _divide(self, files: Collection[str]) -> tuple[list[Folder], list[Folder]]:
        """Split the manifest entries into those matching the given file keys and the rest."""
        files, selected, remaining = set(files), [], []
        parents = tuple({key.rpartition("/")[0] for key in files})
        for folder in self.folders():
            if folder.part_of:
                parts = [folder]
            elif files and (folder.version is None or folder.path.endswith(parents)):
                parts = self._parts(folder)
            else:
                parts = []
            matched = [part for part in parts if part.key in files]
            if 0 < len(matched) < len(parts):
                selected += matched
                remaining += [part for part in parts if part.key not in files]
            else:
                (selected if matched else remaining).append(folder)
        return selected, remaining

    def _parts(self, folder: Folder) -> list[Folder]:
        """Expand a folder into one manifest entry per file."""

        def build_file_entry(uri: str) -> Folder:
            name = uri.rpartition("/")[2]
            path = (
                exact_path(uri) if folder.version is None else f"{folder.path}/{name}"
            )
            changes = {"path": path, "part_of": folder.path, "key": _file_key(uri)}
            return dataclasses.replace(folder, **changes)

        df = self.spark.read.schema(self._traced).parquet(self._location(folder))
        return [build_file_entry(uri) for uri in sorted(df.inputFiles())]

    def _next_version(self) -> int:
        return self._current().version + 1

    def _conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Cast the stored columns to their declared types, passing ``extra_cols`` through."""
        if missing := set(self.schema.names) - set(df.columns):
            raise ValueError(f"rows for {self.path} lack the columns {sorted(missing)}")
        conformed_df = df.to(self._traced.toNullable())
        if extra_cols:
            # ``to`` has validated the types. Cast here, as it would rebuild structs field by field.
            input_cols = {name.lower(): F.col(name) for name in df.columns}
            cast_cols = (
                input_cols.get(field.name.lower(), F.lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in conformed_df.schema
            )
            conformed_df = df.select(*cast_cols, *extra_cols)
        return conformed_df.withColumn(VERSION, F.lit(self._next_version()))

    def _sorted(self, df: DataFrame, *leading_cols: str) -> DataFrame:
        return (
            df.sortWithinPartitions(*leading_cols, *self._sorted_by)
            if self._sorted_by
            else df
        )

    def _write_by_season(self, df: DataFrame, path: str) -> list[Folder]:
        df = self._sorted(df, SEASON_FOLDER)
        df.write.partitionBy(SEASON_FOLDER).parquet(f"{self.path}/{path}")
        folders = []
        for name in Directory(self.spark, f"{self.path}/{path}").names(
            f"{SEASON_FOLDER}=*"
        ):
            label = name.removeprefix(f"{SEASON_FOLDER}=")
            season = None if label == OTHER_SEASONS else label
            folders.append(Folder(f"{path}/{name}", self._next_version(), season))
        return folders

    def _latest(self) -> Manifest:
        if self._known is None or self._listings.has(
            _file_name(self._known.version + 1)
        ):
            name = self._listings.last_name("*.json")
            payload = (
                json.loads(self._listings.read_text(name)) if name else {"folders": []}
            )
            folders = [Folder(**folder) for folder in payload.pop("folders")]
            self._known = Manifest(**payload, folders=folders)
        return self._known

    def _current(self) -> Manifest:
        manifest = self._latest()
        if not manifest.exists:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return manifest

    def _save(self, manifest: Manifest) -> None:
        text = json.dumps(dataclasses.asdict(manifest))
        self._listings.create_text(_file_name(manifest.version), text)
        self._known = manifest


def unused_writes(spark: SparkSession, root: str) -> list[str]:
    """List unused writes of all tables under ``root``, including side outputs and stream tables."""
    fs, pattern = resolve_hadoop_path(spark, root + "/{*,*/*,*/*/*,*/*/*/*}/listings")
    paths = sorted(
        status.getPath().getParent().toString() for status in fs.globStatus(pattern)
    )
    return [
        write
        for path in paths
        for write in Table(spark, path, StructType()).unused_writes()
    ]


class KeyedTable:
    """A merge-on-read table with one current row per key, for frequently updated results.

    An upsert appends only the changed rows, and reads return the latest row for each key. The
    table is compacted every ``fold_after`` upserts to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold_after: int = 16,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self._fold_after = fold_after
        self._changes = Table(spark, path, schema).create()

    def read(
        self, seasons: Seasons = None, *, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, optionally filtered by a semi join with ``among``."""
        folders = self._changes.folders()
        df = self._changes.scan(folders, seasons)
        if among is not None:
            df = df.join(among, among.columns, "left_semi")
        if len({folder.version for folder in folders}) > 1:
            df = keep_last(df, self.key, [VERSION])
        return df.select(self.schema.names)

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Insert or update rows. Keys must be unique within ``df``."""
        self._changes.append(df, batch)
        if (
            len({folder.version for folder in self._changes.folders()})
            > self._fold_after
        ):
            self._changes.replace(self.read())
