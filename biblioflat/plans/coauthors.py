"""Co-authorship questions over the authorship edges.

The core functions take flat-table DataFrames (works_authorships, authors, works),
so they run equally on freshly derived tables or on written, clustered ones; the
`(spark, root)` wrappers derive those tables from the snapshot records.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflat.functions.fields import ID_PREFIX, entity_url
from biblioflat.operators.pairs import pairs_in_cells, pairs_within
from biblioflat.operators.ranking import ordered_positions, positions_within, top_k
from biblioflat.operators.records import first_seen_lines, require_id
from biblioflat.plans import flat_tables
from biblioflat.plans.flat_tables import flat_table
from biblioflat.session import stored
from biblioflat.sources.records import read_records
from biblioflat.sources.tables_io import read_table

DEFAULT_AUTHOR = ID_PREFIX + "A1"
DEFAULT_INSTITUTION = ID_PREFIX + "I1"


def _rank_order() -> list:
    """Ranking order: most shared papers first, then collaborator name."""
    return [F.col("n_papers").desc(), F.col("collaborator").asc_nulls_last()]


# ---- core operators --------------------------------------------------------------

def target_works(authorships: DataFrame, author_id: str) -> DataFrame:
    """Distinct work ids on which the author has at least one authorship row."""
    return authorships.where(F.col("author_id") == author_id).select("work_id").distinct()


def works_of_author(authorships: DataFrame, author_id: str) -> DataFrame:
    """Every authorship row of the author's works, each as often as it occurs."""
    return authorships.join(stored(target_works(authorships, author_id), "author-works"), "work_id", "left_semi")


def collaborator_counts(authorships: DataFrame, authors: DataFrame, works: DataFrame,
                        author_id: str) -> DataFrame:
    """Co-author display names with the number of distinct non-null shared titles.

    Every input is reduced to distinct pairs before joining: duplicates cannot
    change a distinct count, and deduplicating first keeps hot authors and
    repeated records from multiplying the join.
    """
    co = (works_of_author(authorships, author_id)
          .where(F.col("author_id") != author_id)
          .select("author_id", "work_id").distinct())
    co = stored(co, "co-authors")  # it feeds three joins
    # The author and work tables are first cut down to the target's neighbourhood by
    # semi-joins. While the neighbourhood is small enough to be broadcast, only those rows
    # are deduplicated and shuffled, not the whole tables.
    names = (authors.select(F.col("id").alias("author_id"), F.col("display_name"))
             .join(co.select("author_id"), "author_id", "left_semi").distinct())
    # A matched work with a null title keeps its collaborator group but adds no paper.
    titles = (works.select(F.col("id").alias("work_id"), "title")
              .join(co.select("work_id"), "work_id", "left_semi").distinct())
    pairs = (co.join(names, "author_id").join(titles, "work_id")
             .select(F.col("display_name").alias("collaborator"), "title").distinct())
    return pairs.groupBy("collaborator").agg(F.count("title").alias("n_papers"))


def collaborator_counts_of_many(authorships: DataFrame, authors: DataFrame, works: DataFrame, targets: DataFrame) -> DataFrame:
    """`collaborator_counts` of every author id in `targets` (one column) at once, with the id as `target`."""
    targets = stored(targets.select(F.col(targets.columns[0]).alias("target")).where("target IS NOT NULL").distinct(), "targets")
    listed = authorships.select("work_id", "author_id")
    own = listed.join(targets, F.col("author_id") == F.col("target")).select("work_id", "target").distinct()
    own = stored(own, "works-of-targets")
    on_works = stored(listed.join(own.select("work_id").distinct(), "work_id", "left_semi").distinct(), "co-authors")
    names = (authors.select(F.col("id").alias("author_id"), "display_name")
             .join(on_works.select("author_id").distinct(), "author_id", "left_semi").distinct())
    titles = (works.select(F.col("id").alias("work_id"), "title")
              .join(own.select("work_id").distinct(), "work_id", "left_semi").distinct())
    # Names and titles join each work's rows once, not once for each target.
    named = on_works.join(names, "author_id").select("work_id", "author_id", F.col("display_name").alias("collaborator"))
    pairs = (pairs_within(own.join(titles, "work_id"), named, "work_id").where("author_id <> target")
             .select("target", "collaborator", "title").distinct())
    return pairs.groupBy("target", "collaborator").agg(F.count("title").alias("n_papers"))


def rank_collaborators(counts: DataFrame) -> DataFrame:
    ranked = ordered_positions(counts, _rank_order(), "rank")
    return ranked.select("collaborator", "n_papers", F.col("rank").cast("int").alias("rank"))


def nested_collaborator_counts(work_records: DataFrame, author_id: str | Column) -> DataFrame:
    """Authorship entries per display name on the first-seen records of the author's works.

    Only ids having some record line that names the author are considered, so the
    first-seen choice (and its shuffle) runs over those works alone.
    """
    names_author = F.exists(F.col("authorships"), lambda a: a["author"]["id"] == author_id)
    candidate_ids = stored(require_id(work_records).where(names_author).select("id").distinct(), "author-works")
    lines = require_id(work_records).join(candidate_ids, "id", "left_semi")
    first = first_seen_lines(lines)
    chosen = lines.join(first, ["id", "source_file", "line_no"], "left_semi").where(names_author)
    entries = chosen.select(F.explode(F.col("authorships")).alias("a")).where(
        F.col("a").isNotNull()
        & F.col("a.author.id").isNotNull()
        & (F.col("a.author.id") != author_id)
    )
    return entries.groupBy(F.col("a.author.display_name").alias("collaborator")).agg(
        F.count(F.lit(1)).alias("n_papers")
    )


def author_pairs(authorships: DataFrame) -> DataFrame:
    """Unordered pairs of distinct authors sharing works, with the shared-work count.

    Pairs are made in the task that counts them and are never shuffled.
    """
    return _pairs(authorships.select("work_id", F.col("author_id").alias("m")), "author_a", "author_b")


def institution_pairs(authorships: DataFrame) -> DataFrame:
    """Unordered pairs of institutions on the same work, with the shared-work count."""
    rows = authorships.where(F.col("institution_id").isNotNull())
    return _pairs(rows.select("work_id", F.col("institution_id").alias("m")),
                  "institution_a", "institution_b")


def _pairs(members: DataFrame, a: str, b: str) -> DataFrame:
    m = stored(members.where("m IS NOT NULL").distinct(), "members")
    pairs = pairs_in_cells(m.withColumnRenamed("m", a), m.withColumnRenamed("m", b), "work_id", a, b)
    return pairs.where(F.col(a) < F.col(b)).groupBy("cell", a, b).agg(F.count(F.lit(1)).alias("n_works")).drop("cell")


def affiliations(authorships: DataFrame, works: DataFrame) -> DataFrame:
    """Per (author, institution): distinct works and the first and last publication year."""
    links = (authorships.where(F.col("institution_id").isNotNull())
             .select("author_id", "institution_id", "work_id").distinct())
    years = works.groupBy(F.col("id").alias("work_id")).agg(
        F.min("publication_year").alias("y0"), F.max("publication_year").alias("y1")
    )
    return (links.join(years, "work_id", "left")
            .groupBy("author_id", "institution_id")
            .agg(F.count(F.lit(1)).alias("n_works"),
                 F.min("y0").cast("int").alias("first_year"),
                 F.max("y1").cast("int").alias("last_year")))


# ---- queries over a snapshot root --------------------------------------------------

def collaborators(spark: SparkSession, root: str, target: str = DEFAULT_AUTHOR) -> DataFrame:
    """Co-authors of one author, by display name, with the number of distinct shared titles."""
    counts = collaborator_counts(flat_table(spark, root, "works_authorships"),
                                 flat_table(spark, root, "authors"),
                                 flat_table(spark, root, "works"), target)
    return rank_collaborators(counts)


def collaborators_of_many(spark: SparkSession, root: str | None = None, targets: Iterable[str] | DataFrame | None = None,
                          tables: str | None = None) -> DataFrame:
    """The ranking of `collaborators` for every target, with the target's id in front.

    Targets are author ids, by default those whose last known institution is I1. The tables come from the snapshot
    under `root`, or from the folder `tables` of written flat tables.
    """
    def table(name: str) -> DataFrame:
        return read_table(spark, tables, name) if tables else flat_table(spark, root, name)

    authors = table("authors")
    if targets is None:
        targets = authors.where(F.col("last_known_institution") == DEFAULT_INSTITUTION).select("id")
    elif not isinstance(targets, DataFrame):
        targets = spark.createDataFrame([(t,) for t in targets], "target string")
    counts = collaborator_counts_of_many(table("works_authorships"), authors, table("works"), targets)
    ranked = positions_within(counts, ["target"], _rank_order(), "rank")
    return ranked.select("target", "collaborator", "n_papers", F.col("rank").cast("int").alias("rank"))


def top_collaborators(spark: SparkSession, root: str, target: str = DEFAULT_AUTHOR,
                      k: int = 200) -> DataFrame:
    """The first k rows of the collaborator ranking."""
    counts = collaborator_counts(flat_table(spark, root, "works_authorships"),
                                 flat_table(spark, root, "authors"),
                                 flat_table(spark, root, "works"), target)
    ranked = top_k(counts, _rank_order(), k, "rank")
    return ranked.select("collaborator", "n_papers", F.col("rank").cast("int").alias("rank"))


def collaborators_nested(spark: SparkSession, root: str, target: str = "A1") -> DataFrame:
    """The co-author question on nested work records: authorship entries per written name."""
    counts = nested_collaborator_counts(read_records(spark, root, "works"), entity_url(target))
    return rank_collaborators(counts)


def author_works(spark: SparkSession, root: str, target: str = DEFAULT_AUTHOR) -> DataFrame:
    """All authorship rows of the works one author took part in."""
    return works_of_author(flat_table(spark, root, "works_authorships"), target)


def coauthor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The whole co-authorship graph with shared-work counts."""
    return author_pairs(flat_table(spark, root, "works_authorships"))


def institution_collaborations(spark: SparkSession, root: str) -> DataFrame:
    """The institution collaboration graph with shared-work counts."""
    return institution_pairs(flat_table(spark, root, "works_authorships"))


def author_affiliations(spark: SparkSession, root: str) -> DataFrame:
    """Each author's institutions with work counts and first and last publication years."""
    return affiliations(flat_table(spark, root, "works_authorships"), flat_table(spark, root, "works"))


# ---- the same questions stated in DuckDB SQL ------------------------------------------

_TABLES_SQL = (f"works_authorships AS ({flat_tables.WORKS_AUTHORSHIPS_SQL}), "
               f"authors AS ({flat_tables.AUTHORS_NAMES_SQL}), "
               f"works AS ({flat_tables.WORKS_SQL})")

AUTHOR_WORKS_SQL = f"""
WITH {_TABLES_SQL}
SELECT * FROM works_authorships
WHERE work_id IN (SELECT work_id FROM works_authorships WHERE author_id = '{DEFAULT_AUTHOR}')
"""

COAUTHOR_PAIRS_SQL = f"""
WITH {_TABLES_SQL},
m AS (SELECT DISTINCT work_id, author_id FROM works_authorships)
SELECT a.author_id AS author_a, b.author_id AS author_b, COUNT(*) AS n_works
FROM m a JOIN m b ON a.work_id = b.work_id AND a.author_id < b.author_id
GROUP BY 1, 2
"""

INSTITUTION_COLLABORATIONS_SQL = f"""
WITH {_TABLES_SQL},
m AS (SELECT DISTINCT work_id, institution_id FROM works_authorships
      WHERE institution_id IS NOT NULL)
SELECT a.institution_id AS institution_a, b.institution_id AS institution_b, COUNT(*) AS n_works
FROM m a JOIN m b ON a.work_id = b.work_id AND a.institution_id < b.institution_id
GROUP BY 1, 2
"""

AUTHOR_AFFILIATIONS_SQL = f"""
WITH {_TABLES_SQL}
SELECT wa.author_id, wa.institution_id, COUNT(DISTINCT wa.work_id) AS n_works,
       CAST(MIN(w.publication_year) AS INTEGER) AS first_year,
       CAST(MAX(w.publication_year) AS INTEGER) AS last_year
FROM works_authorships wa LEFT JOIN works w ON w.id = wa.work_id
WHERE wa.institution_id IS NOT NULL
GROUP BY 1, 2
"""

COLLABORATORS_NESTED_SQL = f"""
WITH fs AS ({flat_tables.first_seen_sql("work_records")}),
qualifying AS (SELECT authorships FROM fs
               WHERE list_contains(list_transform(authorships, lambda a: a.author.id), '{DEFAULT_AUTHOR}')),
entries AS (SELECT UNNEST(authorships) AS a FROM qualifying),
counted AS (SELECT a.author.display_name AS collaborator FROM entries
            WHERE a IS NOT NULL AND a.author.id IS NOT NULL AND a.author.id <> '{DEFAULT_AUTHOR}')
SELECT collaborator, COUNT(*) AS n_papers,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, collaborator ASC NULLS LAST) AS INTEGER) AS rank
FROM counted GROUP BY collaborator
"""
