"""Mix sources to target weights on a low-discrepancy schedule.

The mix is a sequence of slots of ``BLOCK_WORDS`` words.  Slot i takes the source on
which the i-th van der Corput point falls when sources share the unit interval by
target, so every stretch of the mix holds them in nearly the right shares.  Each
source's texts, in shuffled order, are cut into blocks of the same size, and its r-th
slot takes its r-th block; a source that runs out starts over, up to ``MAX_REPEATS``
passes.  Everything is DataFrame work on row keys and word counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from creditlens.llm.rows import RUN_ROWS, join_facts, running_total, with_row_key
from creditlens.session import reliable_checkpoint

BLOCK_WORDS = 64
MAX_REPEATS = 3
_SLOT_RUN = 1 << 16
#: Cells of the unit interval through which points meet their source.
_CELLS = 1 << 10


_BLANK = r"\x20\x09-\x0D"


def count_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size`` with the ``target`` words of each source.

    In code-point order, NULL last, sources weigh 1, 2, 3, 1, ... and share all words by
    weight.  No target exceeds ``MAX_REPEATS`` times the source; the excess is shared
    again by weight until none does.  The windows see one row per source.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    sized = sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1).withColumn(
        "most", MAX_REPEATS * F.col("source_size"))
    filling = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far, everything = filling.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(so_far), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(so_far), F.lit(0))))
    # sources fill up in this order; the first that does not get full sets the level for the rest
    levelled = sized.withColumn("level", level).withColumn("place", F.row_number().over(filling))
    open_ = F.when(F.col("most") >= F.col("weight") * F.col("level"), F.struct("place", "level"))
    return levelled.withColumn("level", F.min(open_).over(everything)["level"]).select(
        "source", "source_size", F.least(
            F.col("most").cast("double"), F.col("weight") * F.coalesce("level", F.lit(0.0))).alias("target"))


def van_der_corput(index: Column) -> Column:
    """The index's binary digits mirrored behind the point (exact below 2**52)."""
    mirrored = index
    for shift, mask in ((1, 0x5555555555555555), (2, 0x3333333333333333), (4, 0x0F0F0F0F0F0F0F0F),
                        (8, 0x00FF00FF00FF00FF), (16, 0x0000FFFF0000FFFF), (32, 0x00000000FFFFFFFF)):
        mirrored = F.shiftrightunsigned(mirrored, shift).bitwiseAND(F.lit(mask)).bitwiseOR(
            F.shiftleft(mirrored.bitwiseAND(F.lit(mask)), shift))
    return F.shiftrightunsigned(mirrored, 12) / F.lit(float(1 << 52))


def slot_schedule(targets: DataFrame) -> DataFrame:
    """``position, source, turn``: which source each slot takes, and the how-manieth time."""
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    upto = F.sum("target").over(W.orderBy(F.col("source").asc_nulls_last())) / F.lit(max(total, 1.0))
    shares = targets.where("target > 0").withColumn("high", upto).withColumn(
        "low", F.col("high") - F.col("target") / F.lit(max(total, 1.0)))
    # rounding must leave no gap, so each share starts where the one before it ends
    shares = shares.withColumn("low", F.coalesce(F.lag("high").over(W.orderBy("high")), F.lit(0.0))).withColumn(
        "high", F.when(F.lead("high").over(W.orderBy("high")).isNull(), F.lit(2.0)).otherwise(F.col("high")))
    cells = shares.select("source", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS)))).alias("cell"))
    points = targets.sparkSession.range(round(total / BLOCK_WORDS)).select(
        F.col("id").alias("position"), van_der_corput(F.col("id")).alias("point"))
    slots = points.withColumn("cell", F.floor(F.col("point") * _CELLS)).join(cells, "cell").where(
        "point >= low and point < high").select("position", "source", F.floor(
            F.col("position") / _SLOT_RUN).alias("run"))
    return running_total(slots, "source", "run", [F.col("position")], F.lit(1), "turn").select(
        "position", "source", "turn")


def mixed_pieces(rows: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The mix of ``rows`` (``_key, _copy, source, size``), piece by piece, and the sized rows.

    Pieces are ``position, start, _key, _copy, first_word, words``: in order of position, then
    start, they are the mix.  Sized rows add ``source_size`` and ``target``.
    """
    targets = reliable_checkpoint(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))))
    schedule = slot_schedule(targets)
    runs = 1 + rows.count() // RUN_ROWS
    scrambled = F.xxhash64(F.lit(seed), "_key", "_copy")
    ordered = running_total(rows.withColumn("run", F.pmod(scrambled, F.lit(runs))), "source", "run",
                            [scrambled, F.col("_key"), F.col("_copy")], F.col("size"), "offset")
    sized = reliable_checkpoint(join_facts(ordered.drop("run"), targets, "source"))
    start = F.col("offset") + F.col("pass") * F.col("source_size")
    passes = sized.where("size > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)))).select(
        "_key", "_copy", "source", "size", start.alias("start"))
    end = F.col("start") + F.col("size")
    pieces = passes.withColumn("turn", F.explode(F.sequence(
        F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))))
    low = F.greatest("start", F.col("turn") * BLOCK_WORDS)
    pieces = pieces.withColumn("first_word", low - F.col("start")).withColumn(
        "words", F.least(end, (F.col("turn") + 1) * BLOCK_WORDS) - low)
    slots = schedule.select("position", F.col("source").alias("slot_source"), F.col("turn").alias("slot_turn"))
    taken = pieces.join(slots, F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("turn") == F.col("slot_turn")))
    return taken.select("position", "start", "_key", "_copy", "first_word", "words"), sized


def mix_sizes(documents: DataFrame) -> DataFrame:
    """Per row: its ``size`` and ``source_size`` in words, its source's ``target``, and the words ``taken``.

    ``documents`` needs ``doc_id, text, source``.  Rows without words are never taken.
    """
    slim = reliable_checkpoint(with_row_key(documents.select(
        "doc_id", "source", "text")).select("_key", "_copy", "doc_id", "source", count_words("text").alias("size")))
    pieces, sized = mixed_pieces(slim)
    taken = pieces.groupBy("_key", "_copy").agg(F.sum("words").alias("taken"))
    return sized.join(taken, ["_key", "_copy"], "left").select(
        "_key", "_copy", "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def _words_of(text: str) -> Column:
    """The text's words, each with the white space before it."""
    return F.regexp_extract_all(text, F.lit(f"[{_BLANK}]*[^{_BLANK}]+"), F.lit(0))


def _with_key(documents: DataFrame) -> DataFrame:
    """The row keys of :func:`mix_sizes` on whole documents."""
    return documents.withColumn("_key", F.xxhash64("doc_id", "source", "text")).withColumn(
        "_copy", F.row_number().over(W.partitionBy("_key").orderBy("_key")))


def mixed_blocks(documents: DataFrame) -> DataFrame:
    """The mixed text itself, ``position, source, text``: blocks of equal length in schedule order.

    Texts keep their inner white space; where one ends within a block, a line break follows.
    """
    slim = reliable_checkpoint(with_row_key(documents.select(
        "doc_id", "source", "text")).select("_key", "_copy", "source", count_words("text").alias("size")))
    places = mixed_pieces(slim)[0].groupBy("_key", "_copy").agg(
        F.collect_list(F.struct("position", "start", "first_word", "words")).alias("places"))
    keyed = _with_key(documents.select("doc_id", "source", "text")).join(places, ["_key", "_copy"])
    # the list around the words makes sure that a text is taken apart once, not once per piece
    cut = F.flatten(F.transform(F.array(_words_of("text")), lambda words: F.transform("places", lambda p: F.struct(
        p["position"].alias("position"), p["start"].alias("start"),
        F.array_join(F.slice(words, (p["first_word"] + 1).cast("int"), p["words"].cast("int")), "").alias("text")))))
    pieces = keyed.select("source", F.inline(cut))
    return pieces.groupBy("position", "source").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("start", "text"))), lambda piece: piece["text"]), "\n").alias("text"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """``documents`` as the mix takes them: repeated, left out or, where a source's share ends, cut short.

    The words of the result are exactly those that :func:`mix_sizes` reports as taken.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns]
    taken = mix_sizes(documents).where("taken > 0").select(
        F.col("_key").alias("_mix_key"), F.col("_copy").alias("_mix_copy"), F.col("size").alias("_size"),
        F.explode(F.expr("transform(sequence(0, (taken - 1) div size), i -> taken - i * size)")).alias("_left"))
    mixed = _with_key(documents).join(taken, (F.col("_key") == F.col("_mix_key")) & (F.col("_copy") == F.col("_mix_copy")))
    begun = F.array_join(F.slice(_words_of("text"), 1, F.col("_left").cast("int")), "")
    return mixed.withColumn("text", F.when(F.col("_left") < F.col("_size"), begun).otherwise(F.col("text"))).select(*columns)
