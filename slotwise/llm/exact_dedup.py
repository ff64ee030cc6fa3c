"""Groups of equal texts by most-significant-digit radix partitioning.

The first round separates documents by their first characters.  Most documents are then
alone and are finished; the others are split again by the characters that follow, with
ever wider digits, until a document is alone or its text has ended.  Texts are compared
byte for byte, so no digest decides about equality.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.frames import written

#: Characters in the first digit, and how many times wider each next one is.
FIRST_DIGIT = 64
WIDENING = 16


def equal_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      carry: list[str] | None = None) -> DataFrame:
    """One row per row of ``docs``: struct ``document`` with the ``carry`` columns (the id
    by default), ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when identical after lower-casing A-Z; null equals the empty text.
    Of equal texts the row with the largest id is kept (null ids come last), and exactly
    one of several rows with that id.  An empty table gives an empty result.

    A round first counts digits, which Spark adds up before its shuffle, and then joins the
    counts to the rows.  The counts are stored in between: adaptive execution splits a digit
    shared by many rows only where both sides of a merge join come straight from a shuffle.  The
    number of rounds grows with the logarithm of the longest repeated text.
    """
    rows = docs.select(F.struct(*(carry or [id_col])).alias("document"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    width = FIRST_DIGIT
    digit = _prefix(width)
    shared = written(rows.groupBy(digit.alias("digit")).agg(F.count("*").alias("n")).filter("n > 1"), "equal-texts")
    first = written(
        rows.withColumn("digit", digit).join(shared.hint("merge"), "digit", "left")
        .select("document", "id", F.expr("if(n is null, null, text)").alias("text"),
                F.monotonically_increasing_id().alias("row")), "equal-texts")
    done = [first.filter("text is null").select("document", F.col("id").alias("keep_id"),
                                                F.lit(1).cast("long").alias("group_size"),
                                                F.lit(True).alias("kept"))]
    live = first.filter("text is not null")
    while not live.isEmpty():
        width *= WIDENING
        digit = _prefix(width)
        groups = written(live.groupBy(digit.alias("digit")).agg(
            F.count("*").alias("group_size"), F.max(F.struct("id", "row")).alias("keep")), "equal-texts")
        ended = (F.col("group_size") == 1) | (F.char_length("text") < width)
        split = written(
            live.withColumn("digit", digit).join(groups.hint("merge"), "digit")
            .select("document", "id", "row", "group_size", "keep",
                    F.when(~ended, F.col("text")).alias("text")), "equal-texts")
        done.append(split.filter("text is null").select(
            "document", F.col("keep.id").alias("keep_id"), "group_size",
            (F.col("keep.row") == F.col("row")).alias("kept")))
        live = split.filter("text is not null").select("document", "id", "text", "row")
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def _prefix(width: int):
    """The first ``width`` characters, A-Z in lower case: all digits up to this round."""
    return F.translate(F.substring("text", 1, width), string.ascii_uppercase, string.ascii_lowercase)
