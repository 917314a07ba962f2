"""Dropping boilerplate lines by the log templates they follow.

Lines are parsed by a tree of fixed depth, as log messages are: the first level
is the number of tokens, the next ones are the leading tokens, with those that
hold digits generalised.  In a leaf, tokens that few documents share at their
place are variable fields.  What is left is the line's template, and lines
whose template recurs across documents go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quill.llm.columns import bound, record, without
from quill.session import ensure_checkpoint_dir

FIELD = "<*>"
OWN_SHARE = 0.25  # of its lines; documents that differ in fewer are near copies


def _leaf(line: Column, depth: int) -> Column:
    leading = F.regexp_replace(F.substring_index(line, " ", depth), r"\S*\d\S*", FIELD)
    return F.xxhash64(_token_count(line), leading)


def _token_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _part(line_hash: Column) -> Column:
    """A piece of a hash, small enough to add up."""
    return F.pmod(line_hash, F.lit(1 << 40))


def _marks(docs: DataFrame, key: Column, text: str) -> DataFrame:
    """Per document, from its lines that aren't blank: their number, the
    ``total`` of their hashes, and ``ends``, from the smallest and largest hash."""
    hashes = bound(F.split(F.col(text), "\n"), lambda lines: F.transform(
        F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: line != ""), lambda line: F.xxhash64(line)))
    mark = bound(hashes, lambda all_: record(
        size=F.size(all_), ends=F.xxhash64(F.array_min(all_), F.array_max(all_)),
        total=F.aggregate(all_, F.lit(0).cast("long"), lambda total, h: total + _part(h))))
    return docs.select(key.alias("row_key"), mark.alias("mark")).select("row_key", "mark.*")


def _lines(docs: DataFrame, key: Column, text: str, depth: int) -> DataFrame:
    """One row per line that isn't blank."""
    # Whole-text values come first; beside posexplode they would be computed for every line.
    rows = docs.select(key.alias("row_key"), F.xxhash64(text).alias("row_text"), F.split(F.col(text), "\n").alias("lines"))
    rows = rows.select("row_key", "row_text", F.posexplode("lines").alias("at", "raw")).select(
        "row_key", "row_text", "at", F.trim("raw").alias("line")).where(F.col("line") != "")
    return rows.select("row_key", "row_text", "at", "line", F.xxhash64("line").alias("line_hash"), _leaf(F.col("line"), depth).alias("leaf"))


def _origins(followed: DataFrame, marks: DataFrame) -> DataFrame:
    """What stands for a document in counts.  If lines that follow no template
    make up ``OWN_SHARE`` of it or more, they do: different documents differ
    there, whatever they share.  In copies and near copies nearly all lines
    recur, and the ends stand for them, which they mostly have in common."""
    met = followed.groupBy("row_key").agg(F.count("*").alias("n"), F.sum(_part(F.col("line_hash"))).alias("sum"))
    own = F.col("size") - F.col("n")
    return met.join(marks, "row_key").select("row_key", F.when(
        own >= OWN_SHARE * F.col("size"), F.xxhash64(F.col("total") - F.col("sum"), own)).otherwise(F.col("ends")).alias("origin"))


def _templates(lines: DataFrame, least_documents: int, constant_share: float) -> DataFrame:
    """``line_hash`` and ``template`` of the lines in leaves that enough
    different texts reach.  Equal lines are one row from the start, so a line that a
    third of the corpus has costs no more than any other."""
    leaves = (lines.groupBy("leaf").agg(F.count("*").alias("n"), F.min("row_text").alias("low"), F.max("row_text").alias("high"))
              .where((F.col("n") >= least_documents) & (F.col("low") != F.col("high"))).select("leaf"))
    distinct = (lines.join(leaves, "leaf", "left_semi").groupBy("leaf", "line_hash")
                .agg(F.first("line").alias("line"), F.count("*").alias("n")))
    tokens = distinct.select("leaf", "line_hash", "n", F.posexplode(F.split("line", " ")).alias("place", "token"))
    tokens = tokens.withColumn("token", F.when(F.col("token").rlike(r"\d"), FIELD).otherwise(F.col("token")))
    shared = (tokens.groupBy("leaf", "place", "token").agg(F.sum("n").alias("n"))
              .where((F.col("n") >= least_documents) & (F.col("token") != FIELD)).select("leaf", "place", "token"))
    length = F.max("place") + 1
    return (tokens.join(shared.withColumn("constant", F.lit(True)), ["leaf", "place", "token"], "left")
            .groupBy("leaf", "line_hash")
            .agg(F.count("constant").alias("constants"), length.alias("length"),
                 F.array_sort(F.collect_list(F.when(F.col("constant"), F.struct("place", "token")))).alias("fixed"))
            .where(F.col("constants") >= constant_share * F.col("length"))
            .select("line_hash", F.xxhash64("leaf", "fixed").alias("template")))


def drop_template_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", depth: int = 3,
                        least_documents: int = 5, constant_share: float = 0.7) -> DataFrame:
    """Drops every line whose template at least ``least_documents`` documents
    have, and adds ``n_lines`` and ``n_dropped``.

    Copies and near copies of one document count once, so their text stays for
    document-level deduplication.  A template needs ``constant_share`` of its
    tokens constant, which in lines of up to three tokens means all.  Blank lines
    stay.  Null texts stay null with counts of 0; a text may become empty.  Equal
    rows are treated alike; existing columns named like the counts are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.xxhash64(doc_id, text)
    lines = _lines(docs, key, text, depth)
    templates = _templates(lines, least_documents, constant_share).checkpoint()
    followed = lines.select("row_key", "at", "line_hash").join(templates, "line_hash").checkpoint()
    recurring = (followed.join(_origins(followed, _marks(docs, key, text)), "row_key").select("template", "origin").distinct()
                 .groupBy("template").count().where(F.col("count") >= least_documents).select("template"))
    dropped = (followed.join(recurring, "template", "left_semi")
               .groupBy("row_key").agg(F.collect_set("at").alias("gone")))
    rest = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.select(F.struct(*rest).alias("row"), key.alias("row_key")).join(dropped, "row_key", "left")
    split = F.split(F.col("row")[text], "\n")
    left = F.when(F.col("gone").isNull(), F.col("row")[text]).otherwise(F.array_join(without(split, F.col("gone")), "\n"))
    return joined.select(*[(left if c == text else F.col("row")[c]).alias(c) for c in rest],
                         F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
                         F.coalesce(F.size("gone"), F.lit(0)).alias("n_dropped"))
