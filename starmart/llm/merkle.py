"""Merkle fingerprints of documents: equal roots mean equal texts, differing branches say where.

Each line of a text is a paragraph and eight paragraphs in a row are a section.  A paragraph's leaves
are runs of up to four words.  Hashes rise from the leaves to paragraphs, sections and the root.
Everything here is built from DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SECTION_PARAGRAPHS = 8
_LEAF = r"(?:\s*+\S++){1,4}\s*+|\s++"


def with_fingerprint(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add the struct ``name`` with a text's tree: ``root``, ``sections``, ``paragraphs``, ``leaves``.

    ``root`` is a string of 64 hex digits.  It also covers the text's SHA-256, so chance collisions
    of the short inner hashes cannot make different texts look equal.  ``sections`` and
    ``paragraphs`` hold hashes in text order, ``leaves`` those of each paragraph's word runs.  A
    null text has the tree of the empty text.  A column that has the name already is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    runs = F.transform(
        F.split(text, "\n"),
        lambda line: F.transform(
            F.regexp_extract_all(line, F.lit(_LEAF), F.lit(0)),
            lambda leaf: F.xxhash64(leaf),
        ),
    )
    # One step per level: each is used twice and must not be computed twice.
    step = df.withColumn("_runs", runs)
    step = step.withColumn("_paragraphs", F.transform("_runs", lambda run: F.xxhash64(run)))
    starts = F.sequence(F.lit(1), F.size("_paragraphs"), F.lit(_SECTION_PARAGRAPHS))
    step = step.withColumn(
        "_sections",
        F.transform(
            starts, lambda at: F.xxhash64(F.slice("_paragraphs", at, _SECTION_PARAGRAPHS))
        ),
    )
    root = F.sha2(
        F.concat_ws(" ", F.sha2(text, 256), F.col("_sections").cast("array<string>")), 256
    )
    tree = F.struct(
        root.alias("root"),
        F.col("_sections").alias("sections"),
        F.col("_paragraphs").alias("paragraphs"),
        F.col("_runs").alias("leaves"),
    )
    return step.withColumn(name, tree).drop("_runs", "_paragraphs", "_sections")


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of leaves in common.

    Equal roots give 1 at once.  Otherwise the search descends only into sections, and within them
    paragraphs, that differ.  All leaves below equal branches are common; those below differing ones
    are compared as sets, so text that only moved still counts.
    """
    ours, theirs = _changed_leaves(a, b), _changed_leaves(b, a)
    equal = 2 * (_number_of_leaves(a["leaves"]) - F.size(ours))
    mine, others = F.array_distinct(ours), F.array_distinct(theirs)
    common = equal + 2 * F.size(F.array_intersect(mine, others))
    share = F.try_divide(common.cast("double"), equal + F.size(mine) + F.size(others))
    return F.when(a["root"] == b["root"], 1.0).otherwise(F.coalesce(share, F.lit(0.0)))


def _number_of_leaves(leaves: Column) -> Column:
    return F.aggregate(leaves, F.lit(0), lambda total, run: total + F.size(run))


def _changed_leaves(a: Column, b: Column) -> Column:
    return F.flatten(F.transform(changed_paragraphs(a, b), lambda i: F.get(a["leaves"], i)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions (from 0) of the paragraphs of ``a`` that ``b`` does not have at the same place.

    Only sections whose hashes differ are searched.
    """
    size = _SECTION_PARAGRAPHS
    sections = F.filter(
        F.transform(a["sections"], lambda s, i: F.when(~s.eqNullSafe(F.get(b["sections"], i)), i)),
        lambda i: i.isNotNull(),
    )
    places = F.flatten(
        F.transform(sections, lambda i: F.sequence(i * size, i * size + (size - 1)))
    )
    return F.filter(
        places,
        lambda i: F.get(a["paragraphs"], i).isNotNull()
        & ~F.get(a["paragraphs"], i).eqNullSafe(F.get(b["paragraphs"], i)),
    )
