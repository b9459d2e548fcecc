"""Flatten jobs: turn entity record lines into the 33 typed flat tables and write them.

Works and authors keep every usable line; the five deduplicated entities first
reduce their lines to the first-seen record per id, which is stored once. Each table
is then one write job, whose scan reads only the record columns that the table needs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat import catalog
from biblioflat.operators import tables
from biblioflat.plans.flat_tables import table_summary_sql
from biblioflat.session import stored, work_location
from biblioflat.sources.records import first_files, read_records
from biblioflat.sources.snapshot_json import entity_files, parse_lines, read_snapshot_json
from biblioflat.sources.tables_io import write_table

MIRROR_LINES = "mirror_lines"
SUMMARY_SCHEMA = "table_name string, entity string, n_rows bigint"

# Independent table writes run as concurrent Spark jobs; each is small next to a
# cluster, so a few in flight keep executors busy.
_PARALLEL_WRITES = 4


def parent_rows(records: DataFrame, entity: str) -> DataFrame:
    """Usable parent rows of an entity, stored once when deduplicated."""
    rows = tables.entity_rows(records, entity)
    return stored(rows, f"first-seen-{entity}") if entity in catalog.DEDUPLICATED else rows


def write_entity(records: DataFrame, entity: str, out: str,
                 only: list[str] | None = None) -> list[tuple[str, str, int, int]]:
    """Build and write the flat tables of one entity; returns (table, entity, rows, non-null cells)."""
    parents = parent_rows(records, entity)
    specs = [s for s in catalog.tables_of(entity) if only is None or s.name in only]

    def one(spec: catalog.TableSpec) -> tuple[str, str, int, int]:
        return spec.name, entity, *write_table(tables.build(parents, spec.name), out, spec.name)

    with ThreadPoolExecutor(max_workers=_PARALLEL_WRITES) as pool:
        return list(pool.map(one, specs))


def summary(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """One row per table from tuples that begin with its name, entity and rows."""
    return spark.createDataFrame([row[:3] for row in rows], SUMMARY_SCHEMA)


def flatten_entities(spark: SparkSession, root: str, entities: list[str], out: str | None = None,
                     n_files: int = 0, label: str = "flatten") -> DataFrame:
    """Flatten the given entities of a snapshot into `out` and return the table summary.

    n_files > 0 reads only the first n source files of each entity in path order
    (a file counts in full); 0 reads every file.
    """
    out = out or work_location(spark, label)
    rows: list[tuple[str, str, int]] = []
    for entity in entities:
        records = read_records(spark, root, entity)
        files = first_files(records, n_files)
        if files is not None:
            records = read_records(spark, root, entity, files)
        rows.extend(write_entity(records, entity, out))
    return summary(spark, rows)


def flatten_snapshot(spark: SparkSession, root: str, out: str | None = None, n_files: int = 0) -> DataFrame:
    """Whole conversion: all seven entities into the 33 flat tables."""
    return flatten_entities(spark, root, list(catalog.ENTITIES), out, n_files, "flatten_snapshot")


def flatten_first_files(spark: SparkSession, root: str, out: str | None = None, n: int = 2) -> DataFrame:
    """Trial conversion of the first n files of each entity (0 means all files)."""
    return flatten_entities(spark, root, list(catalog.ENTITIES), out, n, "flatten_first_files")


def flatten_works(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The 13 works tables."""
    return flatten_entities(spark, root, ["works"], out, label="flatten_works")


def flatten_authors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The 3 authors tables."""
    return flatten_entities(spark, root, ["authors"], out, label="flatten_authors")


def flatten_concepts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The 5 concepts tables, from the first-seen record per concept."""
    return flatten_entities(spark, root, ["concepts"], out, label="flatten_concepts")


def flatten_institutions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The 5 institutions tables, from the first-seen record per institution."""
    return flatten_entities(spark, root, ["institutions"], out, label="flatten_institutions")


def flatten_publishers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The 3 publishers tables, from the first-seen record per publisher."""
    return flatten_entities(spark, root, ["publishers"], out, label="flatten_publishers")


def flatten_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The 3 sources tables, from the first-seen record per source."""
    return flatten_entities(spark, root, ["sources"], out, label="flatten_sources")


def flatten_topics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The topics table, from the first-seen record per topic."""
    return flatten_entities(spark, root, ["topics"], out, label="flatten_topics")


def convert_records(records_of: Callable[[str], DataFrame], spark: SparkSession, out: str) -> DataFrame:
    """Write the 33 tables from each entity's parsed records; returns their rows and non-null cells.

    The records are stored first, so that text is parsed once however many tables it feeds.
    """
    rows: list[tuple] = []
    for entity in catalog.ENTITIES:
        rows.extend(write_entity(stored(records_of(entity), f"parsed-{entity}"), entity, out))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA + ", n_values bigint")


def convert_mirror(spark: SparkSession, mirror: str, out: str, n_files: int = 0) -> DataFrame:
    """Whole conversion of a mirror folder (data/<entity>/<partition>/*.gz, JSON Lines) into the 33 tables in `out`.

    n_files > 0 converts only the first n files of each entity in path order. An entity without files gives empty tables.
    """
    def records_of(entity: str) -> DataFrame:
        return read_snapshot_json(spark, mirror, entity, entity_files(spark, mirror, entity)[:n_files or None])

    return convert_records(records_of, spark, out)


def flatten_mirror(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The same conversion from `mirror_lines`, a table of the mirror's lines with their source_file and line_no."""
    lines = spark.read.parquet(f"{root.rstrip('/')}/{MIRROR_LINES}.parquet")

    def records_of(entity: str) -> DataFrame:
        return parse_lines(lines.where(F.col("source_file").startswith(f"data/{entity}/")), entity)

    return convert_records(records_of, spark, out or work_location(spark, "flatten_mirror"))


# ---- the conversion summaries stated in DuckDB SQL ------------------------------------

def _entity_summary_sql(entity: str) -> str:
    return table_summary_sql([s.name for s in catalog.tables_of(entity)])


FLATTEN_SNAPSHOT_SQL = table_summary_sql(list(catalog.TABLES))
FLATTEN_WORKS_SQL = _entity_summary_sql("works")
FLATTEN_AUTHORS_SQL = _entity_summary_sql("authors")
FLATTEN_CONCEPTS_SQL = _entity_summary_sql("concepts")
FLATTEN_INSTITUTIONS_SQL = _entity_summary_sql("institutions")
FLATTEN_PUBLISHERS_SQL = _entity_summary_sql("publishers")
FLATTEN_SOURCES_SQL = _entity_summary_sql("sources")
FLATTEN_TOPICS_SQL = _entity_summary_sql("topics")


def first_files_sql(sql: str, n: int) -> str:
    """The same DuckDB SQL over only the first n files (in path order) of each record table."""
    for t in catalog.RECORD_TABLES.values():
        sql = sql.replace(t, f"(SELECT * FROM {t} WHERE source_file IN "
                             f"(SELECT DISTINCT source_file FROM {t} ORDER BY source_file LIMIT {n}))")
    return sql


FLATTEN_FIRST_FILES_SQL = first_files_sql(FLATTEN_SNAPSHOT_SQL, 2)
