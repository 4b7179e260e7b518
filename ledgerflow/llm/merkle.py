"""Document fingerprints: a Merkle tree over pieces, paragraphs and sections.

Lines are paragraphs. A paragraph's leaves are its runs of four words with
their white space, so that a document of a single long line has branches too.
Paragraphs form sections; a section ends after a paragraph whose digest starts
with 0 or 1, so an edit moves no section border but those beside it. Equal
roots mean equal texts. Where roots differ, whole sections and then whole
paragraphs with known digests are skipped, which leaves the edited ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.neighbours import with_next

# White space before a word belongs to the word; what is left at the end of a line is a leaf of its own.
PIECE = r"\s*+\S++(?:\s++\S++){0,3}+|\s++"
LEAF_DIGITS = 6
_LAST = 2 ** 63 - 1


def with_tree(df: DataFrame, text: str, prefix: str) -> DataFrame:
    """Add the tree of a text column (null: empty) as columns <prefix>_root,
    _sections, _paragraphs (digests in order) and _leaves (shortened digests)."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    pieces = F.transform(lines, lambda line: F.transform(
        F.regexp_extract_all(line, F.lit(PIECE), F.lit(0)), lambda piece: F.md5(piece)))
    df = df.withColumn("_pieces", pieces)
    df = df.withColumn(f"{prefix}_paragraphs", F.transform("_pieces", lambda p: F.md5(F.array_join(p, ""))))
    closed = F.transform(f"{prefix}_paragraphs", lambda p: F.when(p < "2", F.concat(p, F.lit("|"))).otherwise(p))
    df = df.withColumn(f"{prefix}_sections", F.transform(
        F.split(F.array_join(closed, ""), r"\|"), lambda s: F.md5(s)))
    return df.withColumns({
        f"{prefix}_root": F.sha2(F.array_join(f"{prefix}_sections", ""), 256),
        f"{prefix}_leaves": F.transform(F.flatten("_pieces"), lambda p: F.left(p, F.lit(LEAF_DIGITS))),
    }).drop("_pieces")


def likeness(a: Column, b: Column) -> Column:
    """Distinct leaves in common over those of the richer tree, 0 to 1; two empty trees are alike."""
    most = F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)


def edited_paragraphs(old: str, new: str) -> Column:
    """Positions (from 0) of the new tree's paragraphs that the old tree lacks; prefixes as in with_tree."""
    positions = F.transform(f"{new}_paragraphs", lambda p, i: F.when(
        ~F.array_contains(f"{old}_paragraphs", p), i))
    return F.when(F.col(f"{old}_root") == F.col(f"{new}_root"), F.array().cast("array<int>")).otherwise(
        F.filter(positions, lambda i: i.isNotNull()))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of (doc_id, text) and the text after an edit.

    The edit replaces the last third of the code points by the first as many
    of the next document: descending doc_id, nulls last, equal ids by text;
    after the last comes the first. Returns doc_id, n_chars,
    edited_sha256, fingerprint and edited_fingerprint (root, then the leaves),
    near_edited and near_next: the likeness of the text's tree to the edited
    text's and to the next document's. Null texts count as empty. Repeated
    rows are kept.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    descending = F.coalesce(F.bitwise_not("doc_id"), F.lit(_LAST))
    df = with_next(texts, descending, ["text", "own_leaves"], ties=["text"], wrap=True,
                   prepare=lambda placed: with_tree(placed, "text", "own"))
    length = F.length("text")
    third = F.floor(length / 3).cast("int")
    df = df.withColumn("edited", F.concat(
        F.substring(F.col("text"), F.lit(1), length - third), F.left("next_text", third)))
    df = with_tree(df, "edited", "edited")
    written = lambda p: F.concat_ws(":", f"{p}_root", F.array_join(f"{p}_leaves", ""))
    return df.select(
        "doc_id", length.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        written("own").alias("fingerprint"), written("edited").alias("edited_fingerprint"),
        likeness(F.col("own_leaves"), F.col("edited_leaves")).alias("near_edited"),
        likeness(F.col("own_leaves"), F.col("next_own_leaves")).alias("near_next"))
