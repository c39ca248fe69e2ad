"""Document fingerprints from spot signatures.

Common words such as articles are the anchors of a text.  From the content word
after an anchor, a chain of content words is one signature; the set of them is
the fingerprint.  Prose is full of anchors and boilerplate has few, so the
fingerprint is about what a text says.  Texts are as alike as their sets
overlap.

Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this to was were which with "
    "au aux avec ce ces dans des du elle en est et il la le les leur ne par pas pour que qui se ses sont sur un une "
    "als am auch auf aus bei das dem den der des die durch ein eine einen er es ist mit nach nicht oder sich sie sind und von vor wie zu zum zur "
    "al como con del el ella era esta las lo los no para pero por si su sus una y"
).split()
#: Content words of a chain.
CHAIN = 3
#: One word in so many also starts a chain wherever it stands, for texts without anchors.
OWN_STARTS = 8


def with_signatures(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the sorted distinct signatures of a text, 32-bit hashes.

    Words are runs of letters and digits, in lower case.  A text without any (null,
    empty) has an empty set; every other text has a signature, since its first
    content word always starts a chain.
    """
    words, marked = f"_{out}_words", f"_{out}_marked"
    anchor = lambda w: w.isin(*dict.fromkeys(ANCHORS))

    def mark(word: Column, k: Column) -> Column:
        starts = (k == 0) | anchor(F.get(words, k - 1)) | (F.pmod(F.hash(word), F.lit(OWN_STARTS)) == 0)
        return F.when(anchor(word) & (F.size(words) > 1), F.lit(None)).otherwise(F.concat(F.when(starts, "~").otherwise(""), word))

    def chain(word: Column, k: Column) -> Column:
        return F.when(word.startswith("~") | (k == 0), F.hash(word, *[F.get(marked, k + n) for n in range(1, CHAIN)]))

    found = df.withColumn(words, F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    found = found.withColumn(marked, F.array_compact(F.transform(words, mark)))
    found = found.withColumn(marked, F.when(F.size(marked) > 0, F.col(marked)).otherwise(F.slice(words, 1, 1)))
    return found.withColumn(out, F.array_sort(F.array_distinct(F.array_compact(F.transform(marked, chain))))).drop(words, marked)


def fingerprint(signatures: str) -> Column:
    """A signature set as text: eight hexadecimal digits for each."""
    return F.array_join(F.transform(signatures, lambda s: F.lower(F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")


def likeness(a: str, b: str, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, from 0 to 1; of two empty sets 1.

    The sizes alone bound it by the smaller over the larger: pairs that these show
    to be under ``least`` are not compared and get 0.
    """
    sizes = F.greatest(F.size(a), F.size(b)), F.least(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    found = F.try_divide(shared.cast("double"), F.size(a) + F.size(b) - shared)
    return F.when(sizes[0] == 0, 1.0).when(sizes[1] < F.lit(least) * sizes[0], 0.0).otherwise(F.coalesce(found, F.lit(0.0)))
