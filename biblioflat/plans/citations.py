"""Citation-network questions over the citation edges (work_id cites referenced_work_id).

Seed sets are passed as Python lists (applied as IN filters that reach the Parquet
scan) or as one-column DataFrames (applied as semi-joins, broadcast only when the
adaptive planner measures them small). Multi-hop expansion keeps the visited set
as a DataFrame and checkpoints each hop, so neither grows on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.functions.abstract import abstract_text as abstract_text_col
from biblioflat.functions.fields import ID_PREFIX, entry, nonempty
from biblioflat.operators.ranking import top_k
from biblioflat.operators.records import first_seen, require_id
from biblioflat.plans import flat_tables
from biblioflat.plans.flat_tables import flat_table
from biblioflat.session import stored
from biblioflat.sources.records import read_records

DEFAULT_SEEDS = tuple(f"{ID_PREFIX}W{i}" for i in range(1, 6))

Seeds = Iterable[str] | DataFrame

#: Edges for each task that removes repeated ids from a step of `hops`.
EDGES_PER_TASK = 1_000_000


def _in(col: str, seeds: Seeds):
    """Filter function keeping rows whose `col` is a seed."""
    if isinstance(seeds, DataFrame):
        ids = seeds.select(F.col(seeds.columns[0]).alias(col)).distinct()
        return lambda df: df.join(ids, col, "left_semi")
    values = sorted(set(seeds))
    return lambda df: df.where(F.col(col).isin(values))


# ---- core operators --------------------------------------------------------------

def citing(edges: DataFrame, seeds: Seeds) -> DataFrame:
    """Distinct works that cite any seed."""
    return (edges.transform(_in("referenced_work_id", seeds))
            .select("work_id").distinct())


def cited(edges: DataFrame, seeds: Seeds) -> DataFrame:
    """Distinct works that any seed cites, dangling ids included."""
    return (edges.transform(_in("work_id", seeds))
            .select(F.col("referenced_work_id").alias("work_id")).distinct())


def neighbourhood(edges: DataFrame, seeds: Seeds, direction: str = "both") -> DataFrame:
    """One-hop neighbours: citing and/or cited works, without duplicates."""
    parts = []
    if direction in ("both", "citing"):
        parts.append(citing(edges, seeds))
    if direction in ("both", "cited"):
        parts.append(cited(edges, seeds))
    if not parts:
        raise ValueError(f"direction must be 'both', 'citing' or 'cited', not {direction!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _step(edges: DataFrame, frontier: DataFrame, direction: str, tasks: int) -> DataFrame:
    """Distinct ids one edge away from the frontier ids, in the traversal direction.

    Each side is a semi-join of the edge scan (two columns) against the frontier. The
    edge table is shuffled only if the frontier is too large to be broadcast.
    """
    parts = []
    if direction in ("both", "cited"):
        parts.append(edges.join(frontier.select(F.col("node").alias("work_id")), "work_id", "left_semi")
                     .select(F.col("referenced_work_id").alias("work_id")))
    if direction in ("both", "citing"):
        parts.append(edges.join(frontier.select(F.col("node").alias("referenced_work_id")),
                                "referenced_work_id", "left_semi")
                     .select("work_id"))
    if not parts:
        raise ValueError(f"direction must be 'both', 'citing' or 'cited', not {direction!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.repartition(tasks, "work_id").distinct()


def hops(edges: DataFrame, seeds: Seeds, k: int = 3, direction: str = "both") -> DataFrame:
    """Every id within k steps of the seeds with its least hop count (at least 1).

    Breadth-first: each round steps from the frontier along the edges and removes
    ids already reached with an anti-join. Only the new ids of a round are stored, so
    plans stay short and the planner knows the frontier's size. The number of tasks follows
    the number of edges, so that a task holds as many ids for any input.
    """
    spark = edges.sparkSession
    if direction not in ("both", "citing", "cited"):
        raise ValueError(f"direction must be 'both', 'citing' or 'cited', not {direction!r}")
    edges = edges.select("work_id", "referenced_work_id")
    if isinstance(seeds, DataFrame):
        frontier = seeds.select(F.col(seeds.columns[0]).alias("node")).distinct()
    else:
        frontier = spark.createDataFrame([(s,) for s in sorted(set(seeds))], "node string")
    frontier = stored(frontier, "hop")
    tasks = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
    reached = spark.createDataFrame([], "work_id string, hop int")
    for h in range(1, k + 1):
        step = _step(edges, frontier, direction, tasks)
        new = stored(step.join(reached.select("work_id"), "work_id", "left_anti"), "hop")
        reached = reached.unionByName(new.select("work_id", F.lit(h).alias("hop")))
        if new.isEmpty():
            break
        frontier = new.select(F.col("work_id").alias("node"))
    return reached


def funder_names(funders: DataFrame) -> DataFrame:
    """id and funders of each work in a list of (work_id, funder): its distinct names, sorted and joined by '; '."""
    name = F.trim("funder")
    return (funders.where(nonempty(name)).groupBy(F.col("work_id").alias("id"))
            .agg(F.array_join(F.array_sort(F.collect_set(name)), "; ").alias("funders")))


def export(work_records: DataFrame, source_records: DataFrame, edges: DataFrame,
           ids: DataFrame, funders: DataFrame | None = None) -> DataFrame:
    """One row per id with the sixteen bibliographic fields of its first-seen record.

    The snapshot names no funders; that field is null unless a list of (work_id, funder) is given.

    Only record lines and edges of the requested ids are read into the shuffle;
    list fields are built from distinct values, sorted.
    """
    wanted = stored(ids.select(F.col(ids.columns[0]).alias("id")).distinct(), "export-ids")
    lines = require_id(work_records).join(wanted, "id", "left_semi").select(
        "id", "title", "display_name", "doi", "publication_date", "type", "language",
        "authorships", "abstract_inverted_index", "primary_location", "open_access",
        "source_file", "line_no",
    )
    rec = first_seen(lines)
    loc_ok = F.col("primary_location").isNotNull() & nonempty(F.col("primary_location.source.id"))
    oa = F.col("open_access")
    authors = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.col("authorships"), lambda a: a["author"]["id"]), lambda x: nonempty(x)
    )))
    fields = rec.select(
        "id", "title", "display_name", "doi", "publication_date", "type", "language",
        F.coalesce(authors, F.array().cast("array<string>")).alias("authorships"),
        abstract_text_col(F.col("abstract_inverted_index")).alias("abstracts"),
        F.when(loc_ok, F.col("primary_location.pdf_url")).alias("pdf_url"),
        F.when(loc_ok, F.col("primary_location.source.id")).alias("source_id"),
        entry(oa, "is_oa").cast("boolean").alias("is_oa"),
        entry(oa, "oa_url").alias("oa_url"),
    )
    citing_ids = (edges.join(wanted.select(F.col("id").alias("referenced_work_id")),
                             "referenced_work_id", "left_semi")
                  .select("referenced_work_id", "work_id").distinct()
                  .groupBy(F.col("referenced_work_id").alias("id"))
                  .agg(F.array_sort(F.collect_list("work_id")).alias("cited_by")))
    sources = first_seen(source_records.select("id", "display_name", "source_file", "line_no")) \
        .select(F.col("id").alias("source_id"), F.col("display_name").alias("source_display_name"))
    out = (wanted.join(fields, "id", "left")
           .join(citing_ids, "id", "left")
           .join(sources, "source_id", "left"))
    if funders is None:
        out = out.withColumn("funders", F.lit(None).cast("string"))
    else:
        named = funder_names(funders.join(wanted.withColumnRenamed("id", "work_id"), "work_id", "left_semi"))
        out = out.join(named, "id", "left")
    empty = F.array().cast("array<string>")
    return out.select(
        "id", "title", "display_name",
        F.coalesce("authorships", empty).alias("authorships"),
        "abstracts", "doi", "publication_date",
        F.coalesce("cited_by", empty).alias("cited_by"),
        "type", "pdf_url", "funders", "is_oa", "language",
        "oa_url", "source_display_name", "source_id",
    )


def reference_checks(works: DataFrame, edges: DataFrame) -> DataFrame:
    """Per work id: references, distinct, self and dangling references."""
    work_ids = works.select(F.col("id").alias("work_id")).distinct()
    known = work_ids.select(F.col("work_id").alias("referenced_work_id"), F.lit(True).alias("_known"))
    pairs = edges.groupBy("work_id", "referenced_work_id").agg(F.count(F.lit(1)).alias("_c"))
    flagged = pairs.join(known, "referenced_work_id", "left")
    per_work = flagged.groupBy("work_id").agg(
        F.sum("_c").alias("n_refs"),
        F.count(F.lit(1)).alias("n_distinct_refs"),
        F.sum(F.when(F.col("referenced_work_id") == F.col("work_id"), F.col("_c")).otherwise(0)).alias("n_self"),
        F.count(F.when(F.col("_known").isNull(), F.lit(1))).alias("n_dangling"),
    )
    zero = F.lit(0).cast("bigint")
    return work_ids.join(per_work, "work_id", "left").select(
        "work_id",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
          for c in ("n_refs", "n_distinct_refs", "n_self", "n_dangling")],
    )


def citation_counts(edges: DataFrame) -> DataFrame:
    """Per cited id: distinct works, other than itself, citing it."""
    return (edges.where(F.col("work_id") != F.col("referenced_work_id"))
            .select("referenced_work_id", "work_id").distinct()
            .groupBy(F.col("referenced_work_id").alias("work_id"))
            .agg(F.count(F.lit(1)).alias("n_citing")))


# ---- queries over a snapshot root --------------------------------------------------

def _edges(spark: SparkSession, root: str) -> DataFrame:
    return flat_table(spark, root, "works_referenced_works")


def citing_works(spark: SparkSession, root: str, seeds: Seeds = DEFAULT_SEEDS) -> DataFrame:
    """Distinct works that cite any work of a seed set."""
    return citing(_edges(spark, root), seeds)


def cited_works(spark: SparkSession, root: str, seeds: Seeds = DEFAULT_SEEDS) -> DataFrame:
    """Distinct works that any work of a seed set cites."""
    return cited(_edges(spark, root), seeds)


def citation_network(spark: SparkSession, root: str, seeds: Seeds = DEFAULT_SEEDS,
                     direction: str = "both") -> DataFrame:
    """One-hop citation neighbourhood of a seed set."""
    return neighbourhood(_edges(spark, root), seeds, direction)


def citation_network_hops(spark: SparkSession, root: str, seeds: Seeds = (ID_PREFIX + "W1",),
                          k: int = 3, direction: str = "both") -> DataFrame:
    """Multi-hop citation neighbourhood with each reached work's hop distance."""
    return hops(_edges(spark, root), seeds, k, direction)


def citation_export(spark: SparkSession, root: str, seeds: Seeds = DEFAULT_SEEDS, funders: DataFrame | None = None) -> DataFrame:
    """Bibliographic export of a seed set's one-hop citation neighbourhood."""
    edges = _edges(spark, root)
    return export(read_records(spark, root, "works"), read_records(spark, root, "sources"),
                  edges, neighbourhood(edges, seeds, "both"), funders)


def abstract_text(spark: SparkSession, root: str) -> DataFrame:
    """Each work record's abstract rebuilt as plain text."""
    rec = require_id(read_records(spark, root, "works"))
    return rec.select("id", abstract_text_col(F.col("abstract_inverted_index")).alias("abstract"))


def related_works_for(spark: SparkSession, root: str, works: Seeds = DEFAULT_SEEDS) -> DataFrame:
    """Related works listed for given works, with their titles."""
    rel = stored(flat_table(spark, root, "works_related_works").transform(_in("work_id", works))
                 .select("work_id", "related_work_id").distinct(), "related-works")
    titles = (flat_table(spark, root, "works")
              .select(F.col("id").alias("related_work_id"), F.col("title").alias("related_title"))
              .join(rel.select("related_work_id"), "related_work_id", "left_semi").distinct())
    return (rel.join(titles, "related_work_id", "left")
            .select("work_id", "related_work_id", "related_title").distinct())


def retracted_works(spark: SparkSession, root: str) -> DataFrame:
    """Retracted works and how many works in the snapshot still cite them."""
    w = flat_table(spark, root, "works").select(F.col("id").alias("work_id"), "title", "is_retracted")
    ids = stored(w.where("is_retracted").select("work_id").distinct(), "retracted-works")
    retracted = stored(w.join(ids, "work_id", "left_semi").groupBy("work_id").agg(F.min("title").alias("title")), "retracted-works")
    counts = citation_counts(_edges(spark, root).join(
        retracted.select(F.col("work_id").alias("referenced_work_id")), "referenced_work_id", "left_semi"))
    return (retracted.join(counts, "work_id", "left")
            .select("work_id", "title",
                    F.coalesce(F.col("n_citing"), F.lit(0).cast("bigint")).alias("n_citing_works")))


def citation_edge_checks(spark: SparkSession, root: str) -> DataFrame:
    """Per-work counts of references, distinct, self and dangling ones."""
    return reference_checks(flat_table(spark, root, "works"), _edges(spark, root))


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """Referenced ids missing from the snapshot, with the number of distinct citing works."""
    ids = flat_table(spark, root, "works").select(F.col("id").alias("referenced_work_id"))
    return (_edges(spark, root).join(ids, "referenced_work_id", "left_anti")
            .select("referenced_work_id", "work_id").distinct()
            .groupBy("referenced_work_id").agg(F.count(F.lit(1)).alias("n_citing_works")))


def citation_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored citation counts against citations found inside the snapshot."""
    stored = flat_table(spark, root, "works").groupBy(F.col("id").alias("work_id")).agg(
        F.max("cited_by_count").alias("stored_cited_by"))
    found = citation_counts(_edges(spark, root))
    n = F.coalesce(F.col("n_citing"), F.lit(0).cast("bigint"))
    return stored.join(found, "work_id", "left").select(
        "work_id", "stored_cited_by", n.alias("n_citing_in_snapshot"),
        (F.col("stored_cited_by").cast("bigint") - n).alias("difference"))


def top_cited_works(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most cited works by stored citation count, ties by id."""
    per_id = (flat_table(spark, root, "works").groupBy(F.col("id").alias("work_id"))
              .agg(F.max("cited_by_count").alias("cited_by_count"), F.min("title").alias("title"))
              .where(F.col("cited_by_count").isNotNull()))
    ranked = top_k(per_id, [F.col("cited_by_count").desc(), F.col("work_id").asc()], k)
    return ranked.select("work_id", "title", "cited_by_count", F.col("rank").cast("int").alias("rank"))


# ---- the same questions stated in DuckDB SQL ------------------------------------------

def _seed_list(seeds: Iterable[str]) -> str:
    return ", ".join(f"'{s}'" for s in seeds)


_DEFAULT_SEED_LIST = _seed_list(DEFAULT_SEEDS)

_TABLES_SQL = (f"refs AS ({flat_tables.WORKS_REFERENCED_WORKS_SQL}), "
               f"works AS ({flat_tables.WORKS_SQL})")

CITING_WORKS_SQL = f"""
WITH {_TABLES_SQL}
SELECT DISTINCT work_id FROM refs WHERE referenced_work_id IN ({_DEFAULT_SEED_LIST})
"""

CITED_WORKS_SQL = f"""
WITH {_TABLES_SQL}
SELECT DISTINCT referenced_work_id AS work_id FROM refs WHERE work_id IN ({_DEFAULT_SEED_LIST})
"""

CITATION_NETWORK_SQL = f"""
WITH {_TABLES_SQL}
SELECT work_id FROM refs WHERE referenced_work_id IN ({_DEFAULT_SEED_LIST})
UNION
SELECT referenced_work_id FROM refs WHERE work_id IN ({_DEFAULT_SEED_LIST})
"""

CITATION_NETWORK_HOPS_SQL = f"""
WITH RECURSIVE {_TABLES_SQL},
arcs AS (SELECT work_id AS src, referenced_work_id AS dst FROM refs
         UNION SELECT referenced_work_id, work_id FROM refs),
walk(node, hop) AS (
    SELECT DISTINCT dst, 1 FROM arcs WHERE src = '{ID_PREFIX}W1'
    UNION
    SELECT a.dst, w.hop + 1 FROM walk w JOIN arcs a ON a.src = w.node WHERE w.hop < 3
)
SELECT node AS work_id, CAST(MIN(hop) AS INTEGER) AS hop FROM walk GROUP BY node
"""

RETRACTED_WORKS_SQL = f"""
WITH {_TABLES_SQL},
r AS (SELECT id, MIN(title) AS title FROM works GROUP BY id HAVING bool_or(is_retracted))
SELECT r.id AS work_id, r.title,
       COUNT(DISTINCT e.work_id) FILTER (WHERE e.work_id <> r.id) AS n_citing_works
FROM r LEFT JOIN refs e ON e.referenced_work_id = r.id
GROUP BY r.id, r.title
"""

CITATION_EDGE_CHECKS_SQL = f"""
WITH {_TABLES_SQL},
ids AS (SELECT DISTINCT id FROM works)
SELECT i.id AS work_id, COUNT(e.referenced_work_id) AS n_refs,
       COUNT(DISTINCT e.referenced_work_id) AS n_distinct_refs,
       COUNT(*) FILTER (WHERE e.referenced_work_id = i.id) AS n_self,
       COUNT(DISTINCT e.referenced_work_id) FILTER (WHERE e.referenced_work_id IS NOT NULL
                                                   AND k.id IS NULL) AS n_dangling
FROM ids i LEFT JOIN refs e ON e.work_id = i.id LEFT JOIN ids k ON k.id = e.referenced_work_id
GROUP BY i.id
"""

DANGLING_REFERENCES_SQL = f"""
WITH {_TABLES_SQL}
SELECT referenced_work_id, COUNT(DISTINCT work_id) AS n_citing_works
FROM refs e WHERE NOT EXISTS (SELECT 1 FROM works w WHERE w.id = e.referenced_work_id)
GROUP BY referenced_work_id
"""

CITATION_COUNT_CHECK_SQL = f"""
WITH {_TABLES_SQL},
stored AS (SELECT id, MAX(cited_by_count) AS s FROM works GROUP BY id),
found AS (SELECT referenced_work_id AS id, COUNT(DISTINCT work_id) AS n FROM refs
          WHERE work_id <> referenced_work_id GROUP BY 1)
SELECT s.id AS work_id, CAST(s.s AS INTEGER) AS stored_cited_by,
       COALESCE(f.n, 0) AS n_citing_in_snapshot,
       CAST(s.s AS BIGINT) - COALESCE(f.n, 0) AS difference
FROM stored s LEFT JOIN found f ON f.id = s.id
"""

TOP_CITED_WORKS_SQL = f"""
WITH {_TABLES_SQL},
per AS (SELECT id, MAX(cited_by_count) AS c, MIN(title) AS t FROM works GROUP BY id
        HAVING MAX(cited_by_count) IS NOT NULL),
ranked AS (SELECT id AS work_id, t AS title, CAST(c AS INTEGER) AS cited_by_count,
                  CAST(row_number() OVER (ORDER BY c DESC, id) AS INTEGER) AS rank FROM per)
SELECT * FROM ranked WHERE rank <= 100
"""

RELATED_WORKS_FOR_SQL = f"""
WITH rel AS ({flat_tables.WORKS_RELATED_WORKS_SQL}), works AS ({flat_tables.WORKS_SQL})
SELECT DISTINCT r.work_id, r.related_work_id, w.title AS related_title
FROM rel r LEFT JOIN works w ON w.id = r.related_work_id
WHERE r.work_id IN ({_DEFAULT_SEED_LIST})
"""

def _abstract_by_line_sql(records: str) -> str:
    """DuckDB SQL: (source_file, line_no, id, abstract) for every row of a work-record set."""
    return f"""
WITH w AS (SELECT id, source_file, line_no, abstract_inverted_index AS idx FROM ({records})),
entries AS (SELECT source_file, line_no, UNNEST(idx) AS ent, generate_subscripts(idx, 1) AS i FROM w),
placed AS (SELECT source_file, line_no, i, ent.word AS word, UNNEST(ent.positions) AS pos
           FROM entries WHERE ent IS NOT NULL),
joined AS (SELECT source_file, line_no, string_agg(word, ' ' ORDER BY pos, i) AS abstract
           FROM placed WHERE pos IS NOT NULL GROUP BY 1, 2)
SELECT w.source_file, w.line_no, w.id,
       CASE WHEN w.idx IS NULL THEN NULL ELSE COALESCE(j.abstract, '') END AS abstract
FROM w LEFT JOIN joined j ON j.source_file = w.source_file AND j.line_no = w.line_no
"""


ABSTRACT_TEXT_SQL = f"""
SELECT id, abstract
FROM ({_abstract_by_line_sql("SELECT * FROM work_records WHERE id IS NOT NULL AND id <> ''")})
"""

_OA_ENTRY = "list_filter(f.open_access, lambda e: e.key = '{k}')[1].value"
_KEPT_SOURCE = ("CASE WHEN f.primary_location.source.id <> '' THEN f.primary_location.source.id END")

CITATION_EXPORT_SQL = f"""
WITH refs AS ({flat_tables.WORKS_REFERENCED_WORKS_SQL}),
network AS (SELECT work_id AS id FROM refs WHERE referenced_work_id IN ({_DEFAULT_SEED_LIST})
            UNION
            SELECT referenced_work_id FROM refs WHERE work_id IN ({_DEFAULT_SEED_LIST})),
fs AS ({flat_tables.first_seen_sql("work_records")}),
abstracts AS ({_abstract_by_line_sql("SELECT * FROM fs")}),
src AS ({flat_tables.first_seen_sql("source_records")}),
citing AS (SELECT referenced_work_id AS id, list_sort(list_distinct(list(work_id))) AS cited_by
           FROM refs GROUP BY 1)
SELECT n.id, f.title, f.display_name,
       COALESCE(list_sort(list_distinct(list_filter(list_transform(f.authorships, lambda a: a.author.id),
                                                    lambda x: x IS NOT NULL AND x <> ''))),
                CAST([] AS VARCHAR[])) AS authorships,
       ab.abstract AS abstracts, f.doi, f.publication_date,
       COALESCE(c.cited_by, CAST([] AS VARCHAR[])) AS cited_by, f.type,
       CASE WHEN {_KEPT_SOURCE} IS NOT NULL THEN f.primary_location.pdf_url END AS pdf_url,
       CAST(NULL AS VARCHAR) AS funders,
       CASE {_OA_ENTRY.format(k="is_oa")} WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_oa,
       f.language, {_OA_ENTRY.format(k="oa_url")} AS oa_url,
       s.display_name AS source_display_name, {_KEPT_SOURCE} AS source_id
FROM network n
LEFT JOIN fs f ON f.id = n.id
LEFT JOIN abstracts ab ON ab.source_file = f.source_file AND ab.line_no = f.line_no
LEFT JOIN citing c ON c.id = n.id
LEFT JOIN src s ON s.id = {_KEPT_SOURCE}
"""
