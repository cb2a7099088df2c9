"""Order MinHash fingerprints: alike for texts that a few edits turn into each other.

Built from DataFrame functions alone. The tokens of a text are its words, or the
characters of words that are very long, and a k-mer is three tokens in a row
(or the whole text, if shorter). Equal k-mers of a text are numbered in order, so
repeats count. The numbered k-mers are dealt by hash into components of two
halves each; every half selects its k-mer with the smallest hash, and a component
is a hash of its two k-mers in the order in which the text has them. A moved or
changed passage therefore changes components, and an untouched one keeps them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KMER = 3
COMPONENTS = 32
DIGITS = 4
NOTHING = "-" * DIGITS
# A word of up to 16 characters is one token. A longer one, such as a text without spaces, gives its characters one by
# one, so that an insertion moves only the k-mers around it.
TOKEN = r"[^\x20\x09-\x0D]{1,16}(?![^\x20\x09-\x0D])|[^\x20\x09-\x0D]"


def likeness(a: Column, b: Column) -> Column:
    """Share of equal components among those that either fingerprint has, from 0 to 1; 1 if neither has any."""
    def part(x: Column, j: Column) -> Column:
        return F.substring(x, j * DIGITS + 1, F.lit(DIGITS))

    places = F.sequence(F.lit(0), F.lit(COMPONENTS - 1))
    filled = F.size(F.filter(places, lambda j: (part(a, j) != NOTHING) | (part(b, j) != NOTHING)))
    equal = F.size(F.filter(places, lambda j: (part(a, j) != NOTHING) & (part(a, j) == part(b, j))))
    return F.when(filled == 0, 1.0).otherwise(equal / filled)


def numbered_components(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """``(keys..., component, digits)`` of every text that has a token.

    ``keys`` name a text, and the rows should be partitioned by some of them already: nothing is shuffled then.
    """
    tokens = F.regexp_extract_all(text_col, F.lit(TOKEN), F.lit(0))
    kmers = (texts.select(*keys, tokens.alias("tokens"))
             .select(*keys, F.posexplode(F.when(F.size("tokens") > 0, F.transform(
                 F.sequence(F.lit(0), F.greatest(F.size("tokens") - KMER, F.lit(0))),
                 lambda i: F.xxhash64(*[F.get("tokens", i + j) for j in range(KMER)])))).alias("place", "kmer")))
    occurrence = F.row_number().over(Window.partitionBy("kmer", *keys).orderBy("place"))
    rank = F.col("rank")
    first, second = (F.when(F.shiftright("rank", 5).bitwiseAND(1) == half, rank) for half in (0, 1))
    chosen = (kmers.withColumn("rank", F.xxhash64("kmer", occurrence))
              .groupBy(*keys, F.pmod("rank", F.lit(COMPONENTS)).cast("int").alias("component"))
              .agg(F.min(first).alias("a"), F.min_by("place", first).alias("place_a"),
                   F.min(second).alias("b"), F.min_by("place", second).alias("place_b")))
    in_order = F.when(F.col("place_a") > F.col("place_b"), F.xxhash64("b", "a")).otherwise(F.xxhash64("a", "b"))
    return chosen.select(*keys, "component", F.lpad(F.hex(in_order.bitwiseAND(16 ** DIGITS - 1)), DIGITS, "0")
                         .alias("digits"))


def _joined(digits: Column, offset: int = 0) -> Column:
    return F.array_join(F.transform(F.sequence(F.lit(offset), F.lit(offset + COMPONENTS - 1)),
                                    lambda j: F.coalesce(digits[j], F.lit(NOTHING))), "")


def _constant(numbers: list, kind: str) -> Column:
    """An array of numbers as one value of the plan; an expression for each number would take long to prepare."""
    texts = F.split(F.lit(",".join(map(str, numbers))), ",") if numbers else F.array()
    return texts.cast(f"array<{kind}>")


def with_next_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every text beside the text of the next smaller id; the last is followed by the first.

    Ids are cut into many ranges whose bounds are ids of the table. A range also receives the row at its lower
    bound, marked ``extra``, which is the one that follows its last row. So no task sees more than some ranges.
    Rows of one id follow each other in the order of a hash of their text, and rows without an id come last.
    """
    # K-mers take some twenty times the room of their text, so these tasks are smaller than most.
    tasks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = 8 * tasks
    bounds, top = docs.select(F.percentile_approx(id_col, _constant([i / ranges for i in range(1, ranges)], "double"),
                                                  20 * ranges), F.max(id_col)).first()
    bounds = sorted(set(bounds or []) - {top})
    step = max(1, int(len(bounds) ** 0.5))
    every, some = (_constant(x, "bigint") for x in (bounds, bounds[step - 1::step]))
    near = F.size(F.filter(some, lambda b: b < F.col("id"))) * step
    place = near + F.size(F.filter(F.slice(every, near + 1, F.lit(step)), lambda b: b < F.col("id")))
    follows = F.when(F.col("id").eqNullSafe(F.lit(top)), 0).when(F.get(every, "range") == F.col("id"),
                                                                F.col("range") + 1)
    dealt = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
             .withColumn("range", F.when(F.col("id").isNull(), 0).otherwise(place))
             .withColumn("follows", follows)
             .select("id", "text", F.posexplode(F.when(F.col("follows").isNull(), F.array("range"))
                                                .otherwise(F.array("range", "follows"))).alias("extra", "range"))
             .where("range is not null").repartition(tasks, "range"))
    order = Window.partitionBy("range").orderBy("extra", F.col("id").desc_nulls_last(), F.xxhash64("text"))
    return dealt.select("id", "text", "range", "extra", F.row_number().over(order).alias("row"),
                        F.lead("text").over(order).alias("next_text"))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited form of it, with their likeness.

    The edited text has its last half replaced by the beginning of the next text, in descending order of ids.
    Returns ``(id, n_chars, edited_text_sha256, fingerprint, edited_fingerprint, near_edited, near_next)`` for
    every row. Null texts count as empty; a text without words has a fingerprint of dashes.
    """
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    pairs = with_next_text(docs, id_col, text_col).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)))
    versions = pairs.select("range", F.explode(F.array(
        F.struct((F.col("row") * 2).alias("version"), F.col("text").alias("body")),
        F.struct((F.col("row") * 2 + 1).alias("version"), F.col("edited").alias("body")))).alias("v")).select(
        "range", "v.version", "v.body")
    prints = (numbered_components(versions, ["version", "range"], "body")
              .groupBy("range", F.shiftright("version", 1).alias("row"))
              .agg(F.map_from_entries(F.collect_list(F.struct(
                  F.col("component") + COMPONENTS * F.col("version").bitwiseAND(1), "digits"))).alias("digits"))
              .select("range", "row", _joined(F.col("digits")).alias("fingerprint"),
                      _joined(F.col("digits"), COMPONENTS).alias("edited_fingerprint")))
    blank = F.lit(NOTHING * COMPONENTS)
    about = pairs.select("range", "row", "extra", "id", n.cast("long").alias("n_chars"),
                         F.sha2("edited", 256).alias("edited_text_sha256"))
    whole = about.join(prints, ["range", "row"], "left").withColumns({
        c: F.coalesce(c, blank) for c in ("fingerprint", "edited_fingerprint")})
    following = F.lead("fingerprint").over(Window.partitionBy("range").orderBy("row"))
    return (whole.withColumn("next_fingerprint", following).where("extra = 0")
            .select("id", "n_chars", "edited_text_sha256", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))
