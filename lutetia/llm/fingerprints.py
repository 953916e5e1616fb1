"""Document fingerprints by consistent weighted sampling."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lutetia.llm.storage import stored

# Letters written without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u3005-\u3007\u3041-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
SPACE = r"\s\p{Z}"
# A term is a word, or each three letters in a row where words have no spaces.
WORD = rf"[^{SPACE}]+"
WORD_OR_LETTERS = rf"(?=([{UNSPACED}]{{1,3}}|[^{SPACE}{UNSPACED}]+))(?:[{UNSPACED}]|[^{SPACE}{UNSPACED}]+)"
SAMPLES, GROUP, DIGITS = 32, 8, 4


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """A number between 0 and 1 from ``width`` bits of a hash."""
    part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1))
    return (part + F.lit(0.5)) / F.lit(float(1 << width))


def weighted_samples(terms: DataFrame, keys: list[str], prints: dict[str, str] | None = None) -> DataFrame:
    """One row ``*keys, fingerprint`` from rows ``*keys, term, weight`` (term a long).

    ``prints`` names other weight columns and the fingerprint of each, so that texts with common terms share the
    draws of a term. A term with weight 0 is not in that text.

    Each sample draws, for each term, two Gamma(2, 1) values r and c and a uniform b from a hash of
    the term. It keeps the term and step t = floor(ln(weight) / r + b) with the smallest
    c / exp(r (t - b + 1)). Two fingerprints agree in a sample with a chance equal to the
    sum of the smaller weights over the sum of the larger ones.
    """
    # Groups of samples keep the generated code of a step small enough to be compiled.
    prints = prints or {"weight": "fingerprint"}
    sizes = [f"size{k}" for k in range(len(prints))]
    drawn = terms.select(*keys, "term", *[F.ln(F.expr(f"cast(nullif({w}, 0) as double)")).alias(size) for size, w in zip(sizes, prints)],
                         F.explode(F.array(*[F.lit(i) for i in range(SAMPLES // GROUP)])).alias("group"))
    drawn = drawn.select(*keys, "group", *sizes, *[
        F.xxhash64("term", F.col("group") * GROUP + i).alias(f"h{i}") for i in range(GROUP)])
    hashes = [F.col(f"h{i}") for i in range(GROUP)]
    drawn = drawn.select(*keys, "group", *sizes,
                         *[(-F.ln(_uniform(h, 0, 12) * _uniform(h, 12, 12))).alias(f"r{i}") for i, h in enumerate(hashes)],
                         *[F.ln(-F.ln(_uniform(h, 24, 14) * _uniform(h, 38, 14))).alias(f"c{i}") for i, h in enumerate(hashes)],
                         *[_uniform(h, 52, 12).alias(f"b{i}") for i, h in enumerate(hashes)])

    def least(size: str, i: int) -> Column:
        r, c, b = (F.col(f"{name}{i}") for name in "rcb")
        return F.min(c - r * (F.floor(F.col(size) / r + b) - b + 1)).alias(f"{size}_{i}")

    def digits(size: str) -> Column:
        return F.concat(*[F.right(F.concat(F.lit("0" * DIGITS), F.lower(F.hex(F.xxhash64(f"{size}_{i}")))), F.lit(DIGITS)) for i in range(GROUP)])

    parts = drawn.groupBy(*keys, "group").agg(*[least(size, i) for size in sizes for i in range(GROUP)]).select(
        *keys, "group", *[digits(size).alias(size) for size in sizes])
    return parts.groupBy(*keys).agg(*[
        F.concat(*[F.max(F.when(F.col("group") == i, F.col(size))) for i in range(SAMPLES // GROUP)]).alias(name)
        for size, name in zip(sizes, prints.values())])


def likeness(a: Column, b: Column) -> Column:
    """Share of the samples in which two fingerprints agree."""
    same = [(F.substring(a, i, DIGITS) == F.substring(b, i, DIGITS)).cast("int") for i in range(1, SAMPLES * DIGITS, DIGITS)]
    return reduce(add, same) / F.lit(float(SAMPLES))


def text_terms(texts: DataFrame, keys: list[str], sides: list[str]) -> DataFrame:
    """The terms of the whole texts in the columns ``sides``, with their count in each; a text without words has one empty term."""
    one = texts.select(*keys, F.posexplode(F.array(*sides)).alias("side", "text"))
    words = F.when(F.col("text").rlike(f"[{UNSPACED}]"), F.regexp_extract_all("text", F.lit(WORD_OR_LETTERS), F.lit(1))).otherwise(
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    terms = one.select(*keys, "side", F.explode_outer(words).alias("term"))
    return terms.groupBy(*keys, F.xxhash64(F.coalesce("term", F.lit(""))).alias("term")).agg(
        *[F.count_if(F.col("side") == i).alias(name) for i, name in enumerate(sides)])


def neighbours(ids: DataFrame) -> DataFrame:
    """``doc_id, next_id``: the next smaller id, and the largest after the smallest.

    Ids are sorted in ranges; only one row per range is compared across ranges.
    """
    ranged = stored(ids.select("doc_id").distinct().repartitionByRange("doc_id")
                    .withColumn("part", F.spark_partition_id()), "id-ranges")
    edges = ranged.groupBy("part").agg(F.max("doc_id").alias("largest"))
    across = Window.orderBy("part")
    whole = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edges = edges.select("part", F.coalesce(F.lag("largest").over(across), F.max("largest").over(whole)).alias("before"))
    inside = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ranged.withColumn("inside", inside).join(edges, "part").select(
        "doc_id", F.coalesce("inside", "before").alias("next_id"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``doc_id, text``, and the text with its last third taken from the next document.

    Documents follow each other in descending doc_id, the first after the last. The last
    floor(n / 3) of n characters are replaced by the first as many of the next document.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.

    Null texts count as empty. Rows equal in id and text are returned once; where an id has
    several texts, the smallest replacement and fingerprint stand for it as a neighbour. Rows without
    doc_id are left out. Other columns are ignored.
    """
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    sizes = texts.groupBy("doc_id").agg(F.max(F.length("text")).alias("n"))
    following = stored(neighbours(texts), "neighbours")
    wanted = following.join(sizes, "doc_id").select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("taker"),
                                                    F.floor(F.col("n") / 3).cast("int").alias("n"))
    given = texts.join(wanted, "doc_id").groupBy(F.col("taker").alias("doc_id")).agg(
        F.min(F.substring("text", F.lit(1), F.col("n"))).alias("given"))
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring("given", F.lit(1), third))
    sides = (texts.join(given, "doc_id").select("doc_id", size.cast("long").alias("n_chars"), F.xxhash64("text").alias("mark"),
                                                "text", edited.alias("edited"))
             .withColumn("edited_sha256", F.unhex(F.sha2("edited", 256))))
    row = ["doc_id", "n_chars", "mark", "edited_sha256"]
    both = weighted_samples(text_terms(sides, row, ["text", "edited"]), row, {"text": "fingerprint", "edited": "edited_fingerprint"})
    both = both.withColumn("edited_sha256", F.lower(F.hex("edited_sha256")))
    both = stored(both, "fingerprints")
    of_next = both.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next_fingerprint"))
    return both.join(following, "doc_id").join(of_next, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
