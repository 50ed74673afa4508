"""Landed files: discover, fetch and read deliveries in ``year=Y/month=M`` folders.

A landing folder holds one folder per delivery period, ``year=YYYY/month=MM``,
with the publisher's Parquet files inside, untouched. Listing, copying and
footer reading all run as Spark jobs, so a landing area with many thousands
of files is handled by the executors rather than a loop on one machine.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Relative path of a landed file: exactly two partition levels, then the file.
LANDED_FILE_PATTERN = r"(year=[^/]+/month=[^/]+/[^/]+\.parquet)$"

DISCOVERED_SCHEMA = "file_year int, file_month int, file_name string, size_bytes bigint"


class NoLandedFilesError(FileNotFoundError):
    """Raised when a landing folder holds no delivery file."""


def _listing(spark: SparkSession, pattern: str | Sequence[str]) -> DataFrame:
    """File paths and lengths matching glob ``pattern``; contents are not read."""
    try:
        return spark.read.format("binaryFile").load(pattern).select("path", "length")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            raise NoLandedFilesError(f"no files match {pattern}") from err
        raise


def discover(spark: SparkSession, folder: str) -> DataFrame:
    """List the Parquet files of a landing folder, exactly two levels deep.

    One row per ``year=Y/month=M/<file>.parquet`` with the integer year and
    month of its folders, its path relative to ``folder`` and its size.
    Files at other depths or with other extensions are ignored. Raises
    :class:`NoLandedFilesError` when there is no such file.
    """
    pattern = f"{folder.rstrip('/')}/year=*/month=*/*.parquet"
    files = _listing(spark, pattern)
    rel = F.regexp_extract("path", LANDED_FILE_PATTERN, 1)
    out = files.select(
        F.regexp_extract(rel, r"^year=([0-9]+)/", 1).cast("int").alias("file_year"),
        F.regexp_extract(rel, r"/month=([0-9]+)/", 1).cast("int").alias("file_month"),
        rel.alias("file_name"),
        F.col("length").cast("bigint").alias("size_bytes"),
    )
    if not out.head(1):
        raise NoLandedFilesError(f"no landed Parquet file under {folder}")
    return out


# ------------------------------------------------------------ fetching


def arrow_uri(uri: str) -> str:
    """A Spark-style URI as pyarrow writes it: ``s3://`` for ``s3a://``, two slashes after ``file:``."""
    return re.sub(r"^file:(?!//)", "file://", re.sub(r"^s3[an]://", "s3://", uri))


def arrow_filesystem(uri: str):
    """A pyarrow filesystem and path for a Spark-style URI or a plain path."""
    from pyarrow import fs

    uri = arrow_uri(uri)
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def _open_source(source: str):
    """A readable binary stream for a file path, a filesystem URI or an HTTP(S) URL."""
    if source.startswith(("http://", "https://")):
        from urllib.request import urlopen

        return urlopen(source, timeout=300)
    source_fs, source_path = arrow_filesystem(source)
    return source_fs.open_input_stream(source_path)


def _copy_one(source: str, target: str) -> tuple[int, str]:
    """Copy ``source`` to ``target`` unless it exists; a temporary name and a
    rename make a half-written file invisible and a retried task safe."""
    from pyarrow import fs

    target_fs, target_path = arrow_filesystem(target)
    if target_fs.get_file_info(target_path).type == fs.FileType.File:
        return target_fs.get_file_info(target_path).size, "skipped"
    parent = os.path.dirname(target_path)
    target_fs.create_dir(parent, recursive=True)
    partial = f"{parent}/.{os.path.basename(target_path)}.{uuid.uuid4().hex}.partial"
    with _open_source(source) as src, target_fs.open_output_stream(partial) as dst:
        while True:
            chunk = src.read(8 << 20)
            if not chunk:
                break
            dst.write(chunk)
    target_fs.move(partial, target_path)
    return target_fs.get_file_info(target_path).size, "copied"


FETCH_SCHEMA = "file_year int, file_month int, file_name string, target string, size_bytes bigint, status string"


def monthly_manifest(spark: SparkSession, fleet: str, first: str, last: str) -> DataFrame:
    """The files that a publisher announces for a fleet, one for each month from
    ``first`` to ``last`` (``YYYY-MM``), for :func:`fetch`.

    Publishers keep all files in one folder, so each has its name there as
    ``source_name``. Sizes aren't known beforehand.
    """
    months = F.sequence(F.lit(f"{first}-01").cast("date"), F.lit(f"{last}-01").cast("date"), F.expr("INTERVAL 1 MONTH"))
    found = spark.range(1).select(F.explode(months).alias("m"))
    source = F.concat(F.lit(f"{fleet}_"), F.date_format("m", "yyyy-MM"), F.lit(".parquet"))
    return found.select(
        F.year("m").alias("file_year"),
        F.month("m").alias("file_month"),
        F.concat(F.lit(f"{fleet}/"), F.date_format("m", "'year='yyyy'/month='MM'/'"), source).alias("file_name"),
        F.lit(None).cast("bigint").alias("size_bytes"),
        source.alias("source_name"),
    )


def fetch(manifest: DataFrame, source_root: str, landing_root: str, tasks: int | None = None, unsized: bool = False) -> DataFrame:
    """Copy announced files, byte for byte, into the landing area.

    ``manifest`` has ``file_year``, ``file_month``, ``file_name`` (the path of
    the file under both roots, ``.../year=YYYY/month=MM/<file>``) and
    ``size_bytes``. ``source_root`` may be a folder, a filesystem URI or an
    HTTP(S) base URL; each file is streamed in chunks, never held whole. A
    ``source_name`` column, if there is one, names the file under
    ``source_root``. Entries without a size are announced but not yet
    available; they are reported as 'pending' and, unless ``unsized`` is set,
    not attempted. Files
    already present are 'skipped'; the others are 'copied'. Copies run in
    parallel on the executors; any failed copy fails the job, so the run
    stops. Returns one status row per distinct file.
    """
    spark = manifest.sparkSession
    src_root, dst_root = source_root.rstrip("/"), landing_root.rstrip("/")
    # A file may be announced first without a size and again once it is available.
    named = manifest if "source_name" in manifest.columns else manifest.withColumn("source_name", F.col("file_name"))
    entries = named.groupBy("file_name").agg(*(F.max(c).alias(c) for c in ("file_year", "file_month", "size_bytes", "source_name")))
    n = tasks or spark.sparkContext.defaultParallelism

    def copy_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                target = f"{dst_root}/{row.file_name}"
                if pd.isna(row.size_bytes) and not unsized:
                    out.append((row.file_year, row.file_month, row.file_name, target, None, "pending"))
                    continue
                size, status = _copy_one(f"{src_root}/{row.source_name}", target)
                out.append((row.file_year, row.file_month, row.file_name, target, size, status))
            yield pd.DataFrame(out, columns=["file_year", "file_month", "file_name", "target", "size_bytes", "status"])

    return entries.repartition(n, "file_name").mapInPandas(copy_batches, FETCH_SCHEMA)


# ------------------------------------------------------------ drifted reads


def _footer_schemas(spark: SparkSession, files: DataFrame) -> DataFrame:
    """(path, schema) per file, reading only each file's footer, on the executors."""

    def read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.parquet as pq

        for pdf in batches:
            schemas = []
            for path in pdf["path"]:
                filesystem, p = arrow_filesystem(path)
                with filesystem.open_input_file(p) as handle:
                    arrow_schema = pq.read_schema(handle)
                schemas.append(";".join(f"{f.name}:{f.type}" for f in arrow_schema))
            yield pd.DataFrame({"path": pdf["path"], "schema": schemas})

    return files.select("path").mapInPandas(read_footers, "path string, schema string")


def file_schemas(spark: SparkSession, paths: Sequence[str]) -> list[StructType]:
    """The distinct schemas of all Parquet files under ``paths``, from their footers."""
    listing = _listing(spark, list(paths)).where(F.col("path").endswith(".parquet"))
    examples = _footer_schemas(spark, listing).groupBy("schema").agg(F.min("path").alias("path")).collect()
    return [spark.read.parquet(r["path"]).schema for r in sorted(examples, key=lambda r: r["path"])]


def read_drifted(
    spark: SparkSession,
    paths: Sequence[str],
    conform_to: StructType,
    keep: Sequence[str] = (),
    required: Sequence[str] = (),
    rescue: bool = False,
) -> DataFrame:
    """Read Parquet files whose schemas drift as one relation under ``conform_to``.

    Files are grouped by their footer schema, found on the executors. Each
    group is scanned once with its own schema and conformed (names matched
    ignoring case, lossless casts, missing columns NULL, unknown ones
    dropped); the groups are then stacked by name. The plan therefore grows
    with the number of distinct schemas, not of files. ``keep`` names
    columns carried unchanged (they must exist in every file). Every row of
    every file is kept; with ``rescue``, so is what conforming loses. Raises :class:`NoLandedFilesError` without input, and
    one error that names all ``required`` columns that some file lacks.
    """
    from tierlake.operators.schema import MissingColumnsError, conform, missing_columns

    listing = _listing(spark, list(paths)).where(F.col("path").endswith(".parquet"))
    groups = (
        _footer_schemas(spark, listing)
        .groupBy("schema")
        .agg(F.sort_array(F.collect_list("path")).alias("files"))
        .collect()
    )
    if not groups:
        raise NoLandedFilesError(f"no Parquet file in {list(paths)}")
    scans = [(g["files"][0], spark.read.parquet(*g["files"])) for g in sorted(groups, key=lambda g: g["files"][0])]
    missing = [f"{column} ({file})" for file, df in scans for column in missing_columns(df, required)]
    if missing:
        raise MissingColumnsError(missing, where="landed files")
    frames = [conform(df, conform_to, keep=keep, rescue=rescue) for _, df in scans]
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_landing(
    spark: SparkSession, folder: str, conform_to: StructType, required: Sequence[str] = (), files: Sequence[str] = ()
) -> DataFrame:
    """Read a landing folder's files as conformed rows with their lineage.

    ``files`` names those to read, as paths or patterns; by default all are.

    ``file_year`` and ``file_month`` come from the folder names and
    ``source_file`` is the file's path relative to the landing root's parent
    folders (``.../year=YYYY/month=MM/<file>``); nothing is taken from the
    data. Fails if a file lacks one of the ``required`` columns.
    """
    pattern = f"{folder.rstrip('/')}/year=*/month=*/*.parquet"
    rows = read_drifted(spark, list(files) or [pattern], conform_to, keep=["_metadata"], required=required)
    rel = F.regexp_extract(F.col("_metadata.file_path"), LANDED_FILE_PATTERN, 1)
    base = folder.rstrip("/").split("/")
    prefix = "/".join(base[-2:]) + "/" if len(base) >= 2 else ""
    return rows.select(
        *[F.col(f.name) for f in conform_to.fields],
        F.regexp_extract(rel, r"^year=([0-9]+)/", 1).cast("int").alias("file_year"),
        F.regexp_extract(rel, r"/month=([0-9]+)/", 1).cast("int").alias("file_month"),
        F.concat(F.lit(prefix), rel).alias("source_file"),
    )


def run_fetch(manifest: DataFrame, source_root: str, landing_root: str, unsized: bool = False) -> DataFrame:
    """Run :func:`fetch` once and return its status rows.

    The status is checkpointed to the shared folder as the copies run, so
    reading the result again does not copy again.
    """
    from tierlake.session import cut_lineage

    return cut_lineage(fetch(manifest, source_root, landing_root, unsized=unsized))
