"""Document fingerprints from the words that follow common words.

Wherever one of a few very common words stands, it and the next one to three
words that are not common make a chain; longer runs without a common word go on
in chains of up to four.  Each chain is a signature, and so are its first two
words, which still match where a text is cut off or changed within a chain.  The
rule is the same for texts of every length.  A
fingerprint is the sorted set of a text's signature hashes.  Sets are compared by
Jaccard similarity, which can never exceed the ratio of their sizes: pairs of too
different a size are not compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Very common words of English, French, German and Spanish.
COMMON_WORDS = """
the of and to a in is that it for was on with be as this by are at from
de la le et les des en un du que une est pour qui dans par au pas sur avec
der die und den von zu das mit sich für auf im nicht ist dem eine ein als
el y los se del por las con no una para su es al lo
""".split()
_ANY = "(?:" + "|".join(dict.fromkeys(COMMON_WORDS)) + ")"
_OTHER = f"(?: (?!{_ANY} )[^ ]+)"
#: A text that ends in common words has the last one as a chain, so every text with words has a signature.
_CHAIN = f"(?: {_ANY}{_OTHER}{{1,3}}|{_OTHER}{{1,4}}| {_ANY}(?= $))(?= )"


def _spaced(text: Column) -> Column:
    """The words of a text in lower case, with a space before and after each."""
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def fingerprint(text: Column) -> Column:
    """Sorted 40-bit hashes of a text's signatures.

    Null texts and those without letters or digits have an empty set.  Equal texts
    have equal fingerprints.
    """
    chains = F.regexp_extract_all(_spaced(text), F.lit(_CHAIN), F.lit(0))
    signatures = F.flatten(F.transform(chains, lambda c: F.array(c, F.substring_index(c, " ", 3))))
    return F.array_sort(F.array_distinct(F.transform(signatures, lambda s: F.shiftrightunsigned(F.xxhash64(s), 24))))


def fingerprint_text(found: Column) -> Column:
    """A fingerprint as a string of ten hex digits for each signature."""
    return F.array_join(F.transform(found, lambda h: F.lower(F.lpad(F.hex(h), 10, "0"))), "")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints; 0 without a comparison if their sizes rule out ``at_least``.

    Two empty fingerprints are alike.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    return (
        F.when(large == 0, F.lit(1.0))
        .when((small == 0) | (small < large * F.lit(at_least)), F.lit(0.0))
        .otherwise(both / (small + large - both))
    )


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited version and another text, and compare the first with both.

    Takes ``doc_id, text, edited, other``; null texts count as empty.
    """
    versions = ("text", "edited", "other")
    found = docs.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        *[fingerprint(F.col(c)).alias(c) for c in versions],
    )
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_text(F.col("text")).alias("fingerprint"),
        fingerprint_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        likeness(F.col("text"), F.col("other")).alias("near_next"),
    )


def similar_fingerprints(prints: DataFrame, at_least: float = 0.8) -> DataFrame:
    """Pairs of different fingerprints that are alike: ``a, b, likeness``, where ``a`` and ``b`` are fingerprints.

    Takes the column ``fingerprint``.  Sets are dealt out by the class of their
    size, so only sizes that can be alike meet, and by the rarest of their
    signatures: two alike sets share one of the first few.
    """
    sets = prints.select("fingerprint").where(F.size("fingerprint") > 0).distinct()
    each = sets.select("fingerprint", F.explode("fingerprint").alias("signature"))
    rare = each.groupBy("signature").count()
    ordered = each.join(rare, "signature").groupBy("fingerprint").agg(
        F.array_sort(F.collect_list(F.struct("count", "signature"))).alias("by_rarity")
    )
    size = F.size("fingerprint")
    first = size - F.ceil(size * F.lit(at_least) - F.lit(1e-9)).cast("int") + 1
    kind = F.floor(F.log(size.cast("double")) / F.log(F.lit(1 / at_least))).cast("int")
    keys = ordered.select("fingerprint", kind.alias("kind"), F.explode(F.slice("by_rarity", F.lit(1), first)).alias("k"))
    left = keys.select(F.col("fingerprint").alias("a"), "k.signature", "kind")
    right = keys.select(F.col("fingerprint").alias("b"), "k.signature", F.explode(F.array(F.col("kind"), F.col("kind") - 1)).alias("kind"))
    ahead = (F.size("a") < F.size("b")) | ((F.size("a") == F.size("b")) & (F.col("a") < F.col("b")))
    pairs = left.join(right, ["signature", "kind"]).where(ahead).select("a", "b").distinct()
    return pairs.withColumn("likeness", likeness(F.col("a"), F.col("b"), at_least)).where(F.col("likeness") >= at_least)
