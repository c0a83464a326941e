"""Reading the raw extracts.

Each table is one parquet dataset ``<base_dir>/<name>.parquet`` (a file or a folder of
part files). Reads are lazy: Catalyst pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from onhand.sources import schemas


class SchemaMismatch(ValueError):
    """An input's columns or types differ from its declared schema."""


def _comparable(dtype: T.DataType) -> str:
    # Nullability is not part of the contract of an extract; names and types are. Whether a
    # session infers zone-less parquet timestamps as TIMESTAMP or TIMESTAMP_NTZ is a
    # session setting, so both count as a timestamp; the read uses the declared type.
    if isinstance(dtype, T.StructType):
        return "struct<" + ",".join(f"{f.name}:{_comparable(f.dataType)}" for f in dtype) + ">"
    if isinstance(dtype, T.ArrayType):
        return f"array<{_comparable(dtype.elementType)}>"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dtype.simpleString()


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``actual`` has the declared columns and types."""
    if _comparable(actual) != _comparable(declared):
        raise SchemaMismatch(
            f"{name}: expected {_comparable(declared)}, found {_comparable(actual)}")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Part files whose footers were already checked in this process: path, time and length.
_CHECKED: set[tuple[str, int, int]] = set()


def _part_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = [], fs.listFiles(p, True) if fs.exists(p) else None
    while files is not None and files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.append((status.getPath().toString(), int(status.getModificationTime()),
                          int(status.getLen())))
    return found


def check_files(spark: SparkSession, path: str, declared: T.StructType, name: str) -> None:
    """Check the footer of every new or changed part file below ``path``, several at a time.

    A file that lacks a column would otherwise be read with NULLs in its place. Columns that a
    table is partitioned by are in the folders' names instead.
    """
    new = [f for f in _part_files(spark, path) if f not in _CHECKED]
    with ThreadPoolExecutor(16) as pool:
        schemas_found = pool.map(lambda f: spark.read.parquet(f[0]).schema, new)
        for file, schema in zip(new, schemas_found):
            in_file = T.StructType([f for f in declared if f"/{f.name}=" not in file[0]])
            check_schema(schema, in_file, f"{name} ({file[0]})")
            _CHECKED.add(file)


def read_table(spark: SparkSession, base_dir: str, name: str, *, check: bool = True,
               where: str | None = None) -> DataFrame:
    """Read one extract with its declared schema, checking the files against it first.

    The check reads every part file's footer once per version; the read itself then uses
    the declared schema, so types are stable and a file whose column types change fails
    the scan. ``where`` is an optional SQL predicate pushed into the scan.
    """
    path = table_path(base_dir, name)
    declared = schemas.INPUTS.get(name)
    if declared is None:
        df = spark.read.parquet(path)
    else:
        if check:
            check_files(spark, path, declared, name)
        df = spark.read.schema(declared).parquet(path)
    return df.where(where) if where else df


def read_jdbc(spark: SparkSession, url: str, table: str, *, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              predicates: list[str] | None = None) -> DataFrame:
    """Read a database table in parallel slices.

    Either a numeric ``partition_column`` with bounds, or a list of ``predicates`` (one
    slice each, e.g. one per day), splits the read across tasks.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    return reader.load()


@dataclass
class Tables:
    """Lazy access to every extract under one folder, each read at most once per plan.

    Attribute access (``tables.receipts``) returns the checked DataFrame.
    """

    spark: SparkSession
    base_dir: str
    check: bool = True
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.INPUTS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name, check=self.check)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


class UnreadableSource(RuntimeError):
    """A configured source that could not be read; the message names it."""


def read_source(spark: SparkSession, name: str, spec: dict) -> DataFrame:
    """One table from its own place, checked against its declared schema.

    A spec is ``{"path": ...}`` (parquet, every part file is checked), ``{"format": ..., "path": ...}``
    or ``{"format": "jdbc", "url": ..., "table": ..., "properties": {...}}`` with the other arguments
    of :func:`read_jdbc`. Anything that keeps the table from being read raises
    :class:`UnreadableSource`.
    """
    kind, declared = spec.get("format", "parquet"), schemas.INPUTS.get(name)
    place = spec.get("path") or f"{spec.get('url')} {spec.get('table')}"
    try:
        if kind == "jdbc":
            return read_jdbc(spark, **{"properties": {}} | {k: v for k, v in spec.items() if k != "format"})
        if declared is None or not spec.get("check", True):
            return spark.read.format(kind).load(spec["path"])
        if kind == "parquet":
            check_files(spark, spec["path"], declared, name)
        else:
            check_schema(spark.read.format(kind).load(spec["path"]).schema, declared, name)
        return spark.read.format(kind).schema(declared).load(spec["path"])
    except SchemaMismatch:
        raise
    except Exception as error:
        raise UnreadableSource(f"cannot read {name} from {place}: {error}") from error


def read_sources(spark: SparkSession, specs: dict[str, dict]) -> dict[str, DataFrame]:
    """Tables from several places in one session, one :func:`read_source` each.

    The frames are then joined like any others.
    """
    return {name: read_source(spark, name, spec) for name, spec in specs.items()}
