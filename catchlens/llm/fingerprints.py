"""Short fingerprints that tell how much of their wording two texts share.

Every shingle is hashed once and falls into one of 128 bins by its leading
bits; a bin keeps its smallest hash. A bin that stayed empty borrows the value
of a filled one, which it picks by hashing, so that two texts borrow alike.
Eight low bits of each value are stored. Those agree by chance at times, which
the estimate allows for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catchlens.llm.shingles import bound, shingles
from catchlens.session import shuffle_partitions

BINS = 128
BIN_SHIFT = 57  # leaves the seven leading bits of a hash
STORED_BITS = 8
DIGITS = STORED_BITS // 4


def fingerprint(text: str) -> Column:
    """The fingerprint of the column ``text`` in hexadecimal; empty for a text without words.

    Texts with the same words in the same order have equal fingerprints.
    """
    bin_of = lambda value: F.shiftrightunsigned(value, BIN_SHIFT).cast("int")
    least = lambda hashes: F.filter(hashes, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(hashes, i - 1))))

    def borrowed(filled: Column, number: Column) -> Column:
        return F.array_min(F.transform(filled, lambda x: F.struct(F.xxhash64(number, bin_of(x)).alias("by"), x.alias("x"))))["x"]

    def digits(filled: Column, bins: Column) -> Column:
        def one(number: Column) -> Column:
            at = F.array_position(bins, number).cast("int")
            value = F.when(at > 0, F.get(filled, at - 1)).otherwise(borrowed(filled, number))
            return F.lpad(F.hex(value.bitwiseAND(2**STORED_BITS - 1)), DIGITS, "0")

        return F.lower(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), one), ""))

    packed = lambda filled: bound(F.transform(filled, bin_of), lambda bins: digits(filled, bins))
    whole = lambda hashes: F.when(F.size(hashes) == 0, "").otherwise(bound(least(hashes), packed))
    return bound(F.sort_array(shingles(text)), whole)


def likeness(a: str, b: str) -> Column:
    """The estimated share of shingles that two texts have in common, from their fingerprints.

    Two texts without words are alike; one without is unlike any other.
    """
    part = lambda column, i: F.substring(column, i * DIGITS + 1, F.lit(DIGITS))
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: part(F.col(a), i) == part(F.col(b), i)))
    chance = 2.0**-STORED_BITS
    estimate = F.greatest((same / BINS - chance) / (1 - chance), F.lit(0.0))
    return F.when((F.col(a) == "") | (F.col(b) == ""), (F.col(a) == F.col(b)).cast("double")).otherwise(estimate)


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next ``doc_id``; the first one follows the last.

    Rows are dealt into ranges of ids, and the first row of each range is also
    sent to the range before it, so no task sees more than its range. Rows
    without an id come before all others.
    """
    wanted = max(1, shuffle_partitions(rows))
    ids = rows.select("doc_id").where("doc_id IS NOT NULL")
    found = ids.agg(
        F.min("doc_id").alias("least"), F.percentile_approx("doc_id", [i / wanted for i in range(wanted)], 10 * wanted).alias("cuts")
    ).first()  # one id for each shuffle partition
    cuts = sorted({found["least"], *found["cuts"]}) if found["least"] is not None else [0]
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    bounds = F.lit(cuts)
    further = lambda low, step: F.when(F.get(bounds, low + step) <= F.col("doc_id"), low + step).otherwise(low)
    own = F.aggregate(F.lit(steps), F.lit(0), further)
    before = F.pmod(F.col("_range") + len(cuts) - 1, F.lit(len(cuts)))
    places = F.when(
        F.get(bounds, F.col("_range")) == F.col("doc_id"),
        F.array(F.struct(F.col("_range").alias("at"), F.lit(False).alias("sent")), F.struct(before.alias("at"), F.lit(True).alias("sent"))),
    ).otherwise(F.array(F.struct(F.col("_range").alias("at"), F.lit(False).alias("sent"))))
    dealt = rows.withColumn("_range", own).withColumn("_place", F.explode(places))
    order = Window.partitionBy("_place.at").orderBy("_place.sent", "doc_id")
    following = {f"next_{name}": F.lead(name).over(order) for name in columns}
    return dealt.withColumns(following).where(~F.col("_place.sent")).drop("_range", "_place")


def fingerprinted_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text with its second half replaced by the start of the next document.

    Shows how fingerprints follow a heavy edit. Null texts count as empty;
    other columns are ignored. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the likeness to the edited text and to
    the next document.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("fingerprint", fingerprint("text")), ["text", "fingerprint"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited", edited)
    rows = rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        fingerprint("edited").alias("edited_fingerprint"),
        "next_fingerprint",
    )
    near = {"near_edited": likeness("fingerprint", "edited_fingerprint"), "near_next": likeness("fingerprint", "next_fingerprint")}
    return rows.withColumns(near).drop("next_fingerprint")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document of a source folder and of an edited copy."""
    return fingerprinted_edits(spark.read.parquet(f"{source_dir}/documents.parquet"))
