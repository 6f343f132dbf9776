"""Fingerprints of texts from the words that follow very common words (SpotSigs).

Common words (anchors) are spread evenly over running text but rare in menus and
other clutter. Each anchor and the next three words that are no anchors form one
signature. A text's fingerprint is the set of its signatures; two texts are as alike
as their sets (Jaccard). To find all similar texts, sets are put into partitions by length,
each ``LENGTH_STEP`` times as long as the one before. Sets whose partitions lie too far apart
cannot be alike, and two sets in reach are only compared if they share one of their rarest signatures.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.barrier import computed_once
from ..sources.staging import staged

# Articles, prepositions, conjunctions and forms of "to be" in English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au aux dans de des du elle en est et il la le les par pour que qui sur un une "
    "auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "con del el es las los no para por se su y"
).split()
CHAIN = 3
LENGTH_STEP = 1.25


def spot_signatures(text: Column) -> Column:
    """The sorted distinct signatures of a text, as 32-bit integers.

    A text without a complete signature has each of its words as one, and a text without
    words has one of its own, so that equal texts are always alike. A null text is an empty one.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def chains(w: Column) -> Column:
        anchors = F.filter(F.transform(w, lambda x, k: F.when(x.isin(ANCHORS), k)), lambda k: k.isNotNull())

        def follow(content: Column) -> Column:
            # The k-th anchor, at place p, has p - k content words before it.
            found = F.transform(anchors, lambda p, k: F.when(
                p - k + CHAIN <= F.size(content),
                F.xxhash64(F.get(w, p), *[F.get(content, p - k + n) for n in range(CHAIN)])))
            return F.array_distinct(F.filter(found, lambda h: h.isNotNull()))

        return computed_once(F.filter(w, lambda x: ~x.isin(ANCHORS)), follow)

    def short(hashes: Column, w: Column) -> Column:
        some = F.when(F.size(hashes) > 0, hashes).when(F.size(w) > 0, F.transform(w, lambda x: F.xxhash64(x))) \
            .otherwise(F.array(F.xxhash64(F.lit(""))))
        return F.array_sort(F.array_distinct(F.transform(some, lambda h: F.shiftright(h, 32).cast("int"))))

    return computed_once(words, lambda w: computed_once(chains(w), lambda h: short(h, w)))


def fingerprint(signatures: Column) -> Column:
    """A signature set as text: eight hexadecimal digits for each."""
    return F.array_join(F.transform(signatures, lambda x: F.lpad(F.right(F.hex(x), F.lit(8)), 8, "0")), "")


def length_partition(signatures: Column) -> Column:
    """The partition of a signature set by its length."""
    return F.floor(F.log(F.size(signatures).cast("double")) / math.log(LENGTH_STEP))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def fingerprint_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, class_id`` and the ``signatures`` per row; rows with equal fingerprints share the smallest of their ids.

    An id names one text; repeated rows change nothing.
    """
    own = staged(docs.select(F.col(id_col).alias("id"), spot_signatures(F.col(text_col)).alias("signatures")), "signatures")
    classes = own.groupBy("signatures").agg(F.min("id").alias("class_id"))
    return own.join(classes, "signatures").select("id", "class_id", "signatures")


def similar_classes(classes: DataFrame, least: float = 0.8) -> DataFrame:
    """``class_id, other_id, likeness`` for all pairs of different fingerprints at least ``least`` alike.

    ``classes`` comes from :func:`fingerprint_classes`, which also tells the members of each
    class. The smaller id of a pair comes first. Rows without an id take no part.

    Two sets of likeness ``least`` share so many signatures that they must share one of the
    first few in any common order. With the rarest first, few other sets have those.
    """
    sets = staged(classes.where("id = class_id").select("class_id", "signatures").dropDuplicates(["class_id"]), "signature-sets")
    single = sets.select("class_id", F.size("signatures").alias("size"), length_partition(F.col("signatures")).alias("part"),
                         F.explode("signatures").alias("signature"))
    often = single.groupBy("signature").agg(F.count(F.lit(1)).alias("often"))
    ranked = single.join(often, "signature").groupBy("class_id", "size", "part") \
        .agg(F.array_sort(F.collect_list(F.struct("often", "signature"))).alias("ranked"))
    # A small allowance keeps rounding from shortening the part that must be shared.
    leading = F.slice("ranked", 1, (F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1).cast("int"))
    keys = staged(ranked.select("class_id", "size", "part", F.explode(leading["signature"]).alias("signature")), "rare-signatures")
    reach = math.ceil(-math.log(least) / math.log(LENGTH_STEP) - 1e-9)
    near = keys.withColumn("part", F.explode(F.sequence(F.col("part") - reach, F.col("part") + reach))) \
        .withColumnsRenamed({"class_id": "other_id", "size": "other_size"})
    pairs = keys.join(near, ["signature", "part"]).where("class_id < other_id") \
        .where(F.least("size", "other_size") >= F.greatest("size", "other_size") * least - 1e-9).select("class_id", "other_id").distinct()
    others = sets.toDF("other_id", "other_signatures")
    compared = pairs.join(sets, "class_id").join(others, "other_id") \
        .select("class_id", "other_id", likeness(F.col("signatures"), F.col("other_signatures")).alias("likeness"))
    return compared.where(F.col("likeness") >= least)


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprint each row's text and its edited version, and compare them with each other and the next text.

    ``texts``: doc_id, text, edited, next_signatures (``spot_signatures`` of the text to
    compare with; null for none). Signatures are much smaller than texts, so a caller
    that brings the next text from another row shuffles only these.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    text, edited = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "edited"))
    counted = texts.select("doc_id", F.length(text).cast("long").alias("n_chars"),
                           F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
                           F.struct(spot_signatures(text).alias("own"), spot_signatures(edited).alias("edited"),
                                    F.col("next_signatures").alias("next")).alias("signatures"))
    compared = computed_once(F.col("signatures"), lambda s: F.struct(
        fingerprint(s["own"]).alias("fingerprint"), fingerprint(s["edited"]).alias("edited_fingerprint"),
        likeness(s["own"], s["edited"]).alias("near_edited"),
        F.coalesce(likeness(s["own"], s["next"]), F.lit(0.0)).alias("near_next")))
    return counted.select("doc_id", "n_chars", "edited_sha256", F.inline(F.array(compared)))
