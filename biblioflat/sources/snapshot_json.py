"""Reader of the raw snapshot: gzipped JSON Lines files under data/<entity>/<partition>/.

The reader turns each line into one row of the entity's record layout (the same
columns as the `*_records` tables, see `RECORD_SCHEMAS`), with the file's path
relative to the mirror root as `source_file` and the 1-based physical line number as
`line_no`. A line of only white space gives nothing. Any other line must be a single
JSON object with nothing after it, or the job fails.

Line numbers are derived without moving lines between tasks: every row gets a
monotonically increasing position inside its task, and a small aggregate per file
split (one row per split) yields where each split starts inside its file. A
gzipped file is never split, so it is one split read by one task; an uncompressed
file may be split and is still numbered correctly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COUNTS = "array<struct<year:int,works_count:int,cited_by_count:int,oa_works_count:int>>"
_KV = "array<struct<key:string,value:string>>"
_LOCATION = ("struct<source:struct<id:string,display_name:string>,landing_page_url:string,"
             "pdf_url:string,is_oa:boolean,version:string,license:string>")

# Record layout of each entity, without the line's source_file and line_no. Objects
# whose emptiness matters are key/value lists in source key order.
RECORD_SCHEMAS = {
    "works": (
        "id string, doi string, title string, display_name string, publication_year int, "
        "publication_date string, type string, cited_by_count int, is_retracted boolean, "
        "is_paratext boolean, cited_by_api_url string, "
        "abstract_inverted_index array<struct<word:string,positions:array<int>>>, language string, "
        f"primary_location {_LOCATION}, locations array<{_LOCATION}>, best_oa_location {_LOCATION}, "
        "authorships array<struct<author:struct<id:string,display_name:string,orcid:string>,"
        "author_position:string,institutions:array<struct<id:string,display_name:string>>,"
        "raw_affiliation_string:string>>, "
        f"biblio {_KV}, ids {_KV}, open_access {_KV}, "
        "topics array<struct<id:string,display_name:string,score:double>>, "
        "concepts array<struct<id:string,display_name:string,level:int,score:double>>, "
        "mesh array<struct<descriptor_ui:string,descriptor_name:string,qualifier_ui:string,"
        "qualifier_name:string,is_major_topic:boolean>>, "
        "referenced_works array<string>, related_works array<string>, updated_date string"
    ),
    "authors": (
        "id string, orcid string, display_name string, display_name_alternatives array<string>, "
        "works_count int, cited_by_count int, "
        "last_known_institution struct<id:string,display_name:string>, works_api_url string, "
        f"updated_date string, ids {_KV}, counts_by_year {_COUNTS}"
    ),
    "concepts": (
        "id string, wikidata string, display_name string, level int, description string, "
        "works_count int, cited_by_count int, image_url string, image_thumbnail_url string, "
        f"works_api_url string, updated_date string, ids {_KV}, "
        "ancestors array<struct<id:string,display_name:string,level:int>>, "
        "related_concepts array<struct<id:string,display_name:string,level:int,score:double>>, "
        f"counts_by_year {_COUNTS}"
    ),
    "institutions": (
        "id string, ror string, display_name string, country_code string, type string, "
        "homepage_url string, image_url string, image_thumbnail_url string, "
        "display_name_acronyms array<string>, display_name_alternatives array<string>, "
        "works_count int, cited_by_count int, works_api_url string, updated_date string, "
        f"ids {_KV}, geo {_KV}, "
        "associated_institutions array<struct<id:string,relationship:string>>, "
        "associated_insitutions array<struct<id:string,relationship:string>>, "
        f"counts_by_year {_COUNTS}"
    ),
    "publishers": (
        "id string, display_name string, alternate_titles array<string>, "
        "country_codes array<string>, hierarchy_level int, parent_publisher string, "
        "works_count int, cited_by_count int, sources_api_url string, updated_date string, "
        f"ids {_KV}, counts_by_year {_COUNTS}"
    ),
    "sources": (
        "id string, issn_l string, issn array<string>, display_name string, publisher string, "
        "works_count int, cited_by_count int, is_oa boolean, is_in_doaj boolean, "
        f"homepage_url string, works_api_url string, updated_date string, ids {_KV}, "
        f"counts_by_year {_COUNTS}"
    ),
    "topics": (
        "id string, display_name string, subfield struct<id:string,display_name:string>, "
        "field struct<id:string,display_name:string>, domain struct<id:string,display_name:string>, "
        f"description string, keywords array<string>, works_api_url string, ids {_KV}, "
        "works_count int, cited_by_count int, updated string, updated_date string, "
        "siblings array<struct<id:string,display_name:string>>"
    ),
}

_KV_TYPE = T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                     T.StructField("value", T.StringType())]))


def record_schema(entity: str) -> T.StructType:
    return T.StructType.fromDDL(RECORD_SCHEMAS[entity])


def _numbers_as_text(kind: T.DataType) -> T.DataType:
    if isinstance(kind, T.NumericType):
        return T.StringType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_numbers_as_text(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _numbers_as_text(f.dataType)) for f in kind.fields])
    return kind


def _json_field_type(field: T.StructField) -> T.DataType:
    """How a record field is read from JSON.

    Key/value lists and the abstract are objects. Numbers are read as text and cast later,
    because some files put them in quotes.
    """
    if field.dataType == _KV_TYPE:
        return T.MapType(T.StringType(), T.StringType())
    if field.name == "abstract_inverted_index":
        return T.MapType(T.StringType(), T.ArrayType(T.StringType()))
    return _numbers_as_text(field.dataType)


def json_schema(entity: str) -> T.StructType:
    """The schema JSON lines are parsed with; objects arrive as maps in source key order."""
    return T.StructType([T.StructField(f.name, _json_field_type(f), True)
                         for f in record_schema(entity).fields])


def _to_record(field: T.StructField) -> F.Column:
    c = F.col(f"r.{field.name}")
    if field.dataType == _KV_TYPE:
        return F.map_entries(c).cast(_KV_TYPE).alias(field.name)
    if field.name == "abstract_inverted_index":
        return F.transform(F.map_entries(c), lambda e: F.struct(
            e["key"].alias("word"), e["value"].cast("array<int>").alias("positions"))).alias(field.name)
    return c.cast(field.dataType).alias(field.name)


def parse_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Record rows of one entity from its lines of text (source_file, line_no, line)."""
    # As the only element of a list, an object can't be followed by anything else.
    listed = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit("]")), T.ArrayType(json_schema(entity)), {"mode": "FAILFAST"})
    single = (F.size("_r") == 1) & F.get("_r", F.lit(0)).isNotNull()
    broken = F.raise_error(F.concat_ws(" ", F.lit("not one JSON object: line"), "line_no", F.lit("of"), "source_file"))
    parsed = (lines.where(F.col("line").rlike(r"(?U)\S")).select("source_file", "line_no", listed.alias("_r"))
              .select("source_file", "line_no", F.when(single, F.get("_r", F.lit(0))).otherwise(broken).alias("r")))
    return parsed.select(*[_to_record(f) for f in record_schema(entity).fields], "source_file", "line_no")


def entity_glob(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/data/{entity}/*/*.gz"


def numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Physical lines of text files as (file_path, line_no, value), numbered from 1 per file."""
    raw = (spark.read.text(paths)
           .select("value", F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_block_start").alias("block_start"))
           .withColumn("_pos", F.monotonically_increasing_id()))
    splits = raw.groupBy("file_path", "block_start").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "block_start", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per file split, so the lines themselves are not shuffled.
    return raw.join(F.broadcast(offsets), ["file_path", "block_start"]).select(
        "file_path", (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("line_no"), "value")


def read_snapshot_json(spark: SparkSession, root: str, entity: str,
                       files: Iterable[str] | None = None) -> DataFrame:
    """Record rows of one entity from its JSON Lines files, in the record-table layout.

    `files` limits the read to given paths relative to `root` (as in source_file).
    A missing entity folder gives no rows.
    """
    base = root.rstrip("/")
    if files is None:
        if not _has_files(spark, entity_glob(root, entity)):
            return spark.createDataFrame([], _with_line_columns(record_schema(entity)))
        paths: str | list[str] = entity_glob(root, entity)
    else:
        paths = [f"{base}/{p}" for p in sorted(set(files))]
        if not paths:
            return spark.createDataFrame([], _with_line_columns(record_schema(entity)))
    relative = F.regexp_extract(F.col("file_path"), f"(data/{entity}/[^/]+/[^/]+)$", 1)
    lines = numbered_lines(spark, paths).select(relative.alias("source_file"), "line_no", F.col("value").alias("line"))
    return parse_lines(lines, entity)


def _with_line_columns(schema: T.StructType) -> T.StructType:
    return (T.StructType(list(schema.fields))
            .add("source_file", T.StringType()).add("line_no", T.LongType()))


def _glob(spark: SparkSession, glob: str) -> list:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(glob)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return list(fs.globStatus(path) or [])


def _has_files(spark: SparkSession, glob: str) -> bool:
    return len(_glob(spark, glob)) > 0


def entity_files(spark: SparkSession, root: str, entity: str) -> list[str]:
    """The entity's snapshot files relative to the mirror root, in path order.

    Only file names are listed (one per snapshot file, not per record).
    """
    names = []
    for st in _glob(spark, entity_glob(root, entity)):
        p = st.getPath()
        names.append(f"data/{entity}/{p.getParent().getName()}/{p.getName()}")
    return sorted(names)
