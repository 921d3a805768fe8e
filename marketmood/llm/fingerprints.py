"""Document fingerprints from spot signatures, and the likeness of two fingerprints.

A spot is a common word (an article, a preposition, a form of "to be") right before
a content word.  Its signature is the common word with the chain of content words
that starts there.  Running text is full of spots, menus and tables are not, so the
signatures follow what a document says.  The fingerprint is the set of its
signatures.

Sets are partitioned by length: a set can only be like another of a similar
length, so pairs too far apart are settled by their lengths, without looking at
the signatures.

Defined cases: a null text is empty; a text without any spot is its own only
signature, so it is like equal texts and no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmood.llm.decontamination import words
from marketmood.llm.joins import computed_once

CHAIN = 3

# The most frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on that the this to was with "
    "auf das den der die ein eine ist mit sich und von zu "
    "au dans des du est et la le les par pour que qui un une "
    "con de del el en las los por se y"
).split()



def signatures(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``, the ordered distinct signatures of the column ``text``."""
    word = lambda i: F.get("_words", i)
    common = lambda i: word(i).isin(COMMON_WORDS)
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    kept = [F.col(c) for c in df.columns]
    df = computed_once(df, *kept, words(F.col(text)).alias("_words"))
    # Positions of content words; those after a common word start a chain.
    df = computed_once(df, *kept, "_words", F.filter(upto(F.size("_words")), lambda i: ~common(i)).alias("_content"))
    place = lambda j: F.get("_content", j)
    spots = F.filter(upto(F.size("_content") - (CHAIN - 1)), lambda j: common(place(j) - 1))
    found = F.transform(spots, lambda j: F.hash(word(place(j) - 1), *[word(place(j + k)) for k in range(CHAIN)]))
    df = computed_once(df, *kept, F.sort_array(F.array_distinct(found)).alias("_found"))
    own = F.array(F.hash(F.coalesce(text, F.lit(""))))
    return df.withColumn(name, F.when(F.size("_found") > 0, F.col("_found")).otherwise(own)).drop("_found")


def fingerprint(signature_set: Column) -> Column:
    """A signature set as text; equal sets give equal texts."""
    return F.array_join(signature_set.cast("array<string>"), " ")


def likeness(a: Column, b: Column, least: float = 0.8) -> Column:
    """Jaccard similarity of two signature sets; 0 for pairs whose lengths alone keep them below ``least``."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(shorter < longer * least, F.lit(0.0)).otherwise(shared / (F.size(a) + F.size(b) - shared))
