"""SimHash fingerprints of texts and the search for near ones, in DataFrame functions alone.

The terms of a text are its runs of five words, weighted by how often they occur.  Every term's
64-bit hash votes on each bit; the majority decides.  Texts that share most terms get fingerprints
that differ in few bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits 0 and 32: one sum counts the votes for two bits, each below 2**32.
PAIR = (1 << 32) + 1


def as_long(bits: int) -> Column:
    """An unsigned 64-bit value as a literal."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def fingerprints(texts: DataFrame, keys: list[str], text_column: str = "text", words: int = 5) -> DataFrame:
    """One 64-bit ``fingerprint`` for each distinct value of the key columns.

    Words are split at white space, and case doesn't count.  A text of fewer words is one term; a
    null text is empty, and all empty texts share a fingerprint.  Rows with equal keys vote together,
    so exact repeats change nothing.  Other columns are left out.
    """
    split = texts.select(*keys, F.split(F.lower(F.coalesce(F.col(text_column), F.lit(""))), r"\s+").alias("_words"))
    count = F.greatest(F.size("_words") - (words - 1), F.lit(1))
    terms = F.arrays_zip(*(F.slice("_words", i + 1, count).alias(f"_{i}") for i in range(words)))
    votes = split.select(*keys, F.explode(terms).alias("_term")).select(*keys, F.xxhash64(*(F.col(f"_term._{i}") for i in range(words))).alias("_hash"))
    sums = [F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(PAIR))).alias(f"_{i}") for i in range(32)]
    counted = votes.groupBy(*keys).agg(F.count("*").alias("_terms"), *sums)
    bits = []
    for i in range(32):
        low, high = F.col(f"_{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"_{i}", 32)
        bits += [F.when(2 * low > F.col("_terms"), as_long(1 << i)).otherwise(F.lit(0).cast("long")), F.when(2 * high > F.col("_terms"), as_long(1 << (i + 32))).otherwise(F.lit(0).cast("long"))]
    return counted.select(*keys, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """The number of differing bits."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits: 1 for equal texts, about 0.5 for texts that have nothing in common."""
    return 1 - distance(a, b) / 64


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def flips(width: int, most: int) -> list[int]:
    """All values of ``width`` bits with at most ``most`` bits set."""
    return [sum(1 << bit for bit in bits) for size in range(most + 1) for bits in combinations(range(width), size)]


def near_fingerprints(queries: DataFrame, table: DataFrame, radius: int = 11, blocks: int = 4) -> DataFrame:
    """All pairs of distinct fingerprints of the two tables that differ in at most ``radius`` bits.

    There is a table for each of the ``blocks`` equal parts of a fingerprint, keyed by that part.  Two
    near fingerprints have a part in which they differ in ``radius // blocks`` bits at most, so a query
    looks up its own parts with all changes of so many bits.  A pair is kept in the first such part only.

    Both tables have a long column ``fingerprint``.  Returns query, fingerprint and distance; join
    the tables on them to get at the rows, as any number of rows may share a fingerprint.  Nulls are
    near nothing, and an empty table has no pairs.
    """
    if 64 % blocks:
        raise ValueError(f"64 bits can't be cut into {blocks} equal blocks")
    width, most = 64 // blocks, radius // blocks

    def block(value: Column, index: int) -> Column:
        return F.shiftrightunsigned(value, width * index).bitwiseAND(as_long((1 << width) - 1))

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        distinct = rows.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return distinct.select(name, F.posexplode(F.array(*(block(F.col(name), i) for i in range(blocks)))).alias("block", "bits"))

    changes = F.explode(F.array(*(as_long(change) for change in flips(width, most))))
    probes = keyed(queries, "query").select("query", "block", "bits", changes.alias("change")).select("query", "block", F.col("bits").bitwiseXOR(F.col("change")).alias("bits"))
    differing = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.coalesce(*(F.when(F.bit_count(block(differing, i)) <= most, F.lit(i)) for i in range(blocks)))
    apart = F.bit_count(differing)
    # Both sides grow with the input, though they shrink so well that Spark may take them for small ones.
    pairs = probes.join(keyed(table, "fingerprint").hint("merge"), ["block", "bits"]).where((apart <= radius) & (F.col("block") == first))
    return pairs.select("query", "fingerprint", apart.alias("distance"))


def neighbours(queries: DataFrame, documents: DataFrame, radius: int = 11) -> DataFrame:
    """For each distinct fingerprint of ``queries``, how many documents are near it and which is nearest.

    ``documents`` has the columns doc_id and fingerprint, ``queries`` fingerprint.  Returns fingerprint,
    n_near (documents within ``radius`` bits, those with the same fingerprint included) and near_id (of
    the documents with another fingerprint the nearest, the smallest id on ties; null if there is none).
    Within eleven bits lie most texts of which four fifths of all runs of five words are shared, and
    hardly any unrelated ones.
    """
    texts = documents.groupBy("fingerprint").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    pairs = near_fingerprints(queries, documents, radius).join(texts.hint("merge"), "fingerprint")
    nearest = F.min(F.when(F.col("distance") > 0, F.struct("distance", "first_id")))
    return pairs.groupBy(F.col("query").alias("fingerprint")).agg(F.sum("copies").alias("n_near"), nearest["first_id"].alias("near_id"))
