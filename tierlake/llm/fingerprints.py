"""I-Match fingerprints of texts, by DataFrame functions alone.

The lexicon keeps the terms whose inverse document frequency lies in a band:
rarer ones come and go with every edit, more frequent ones say nothing. A
fingerprint is a row of hashes, each of a text's sorted distinct terms within
one random subset of the lexicon. A small edit changes only the hashes of the
subsets that hold a changed term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bounds of the natural logarithm of distinct texts over those with the term.
LEAST_IDF, MOST_IDF = 1.5, 7.6
#: Draws of random subsets, and the sizes of the nested subsets of a draw: one term in so many belongs to it.
#: Long texts agree in small subsets, short ones in large ones.
DRAWS, SIZES = 12, (32, 128, 512)
_PART = 8
_NO_TERM = "-" * _PART
#: Stands in every text, so that texts without any term of the lexicon stay in the result.
_EVERY_TEXT = ""


def text_key(text: Column) -> Column:
    """The key under which a text's fingerprint is found: equal for equal texts, null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")))


def _terms(text: Column) -> Column:
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+")
    return F.array_union(F.array(F.lit(_EVERY_TEXT)), words).alias("words")


def build_lexicon(docs: DataFrame) -> DataFrame:
    """Hashes of all terms of the corpus whose inverse document frequency lies in the band.

    Copies of a text count once, else the words of a text with many copies would
    pass for frequent ones and leave it without a term.
    A term of the lexicon stands in at least one of exp(MOST_IDF), about 2,000,
    texts. So the lexicon has at most 2,000 times as many terms as the
    average text, however many texts there are.
    """
    number = docs.select(text_key(F.col("text"))).distinct().count()
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).distinct()
    counts = texts.select(F.explode(_terms(F.col("text"))).alias("word")).groupBy(F.xxhash64("word").alias("term")).count()
    idf = F.log(F.lit(float(max(number, 1))) / F.col("count"))
    every = F.xxhash64(F.lit(_EVERY_TEXT))
    return counts.where(idf.between(LEAST_IDF, MOST_IDF) | (F.col("term") == every)).select("term")


def _subset(terms: str, draw: int, size: int) -> Column:
    return F.filter(terms, lambda term: F.pmod(F.hash(term, F.lit(draw)), F.lit(size)) == 0)


def _part_of(terms: str, draw: int, size: int) -> Column:
    """Hash the sorted terms that belong to a subset."""
    return F.transform(F.array(_subset(terms, draw, size)), lambda kept: F.when(F.size(kept) == 0, _NO_TERM).otherwise(
        F.lpad(F.hex(F.shiftrightunsigned(F.xxhash64(kept), 64 - 4 * _PART)), _PART, "0")))[0]


def fingerprints(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Fingerprint each distinct text of the column text: key (see ``text_key``) and fingerprint.

    ``lexicon`` is broadcast; see ``build_lexicon`` for its bound. A text
    without a term of the lexicon has a hash of the whole text in place of every
    part, so it is like no other text but its copies.
    """
    # The key is made before the words are exploded, else it would be made again for each of them.
    terms = (texts.select(text_key(F.col("text")).alias("key"), _terms(F.col("text")))
             .select("key", F.explode("words").alias("word")).select("key", F.xxhash64("word").alias("term")))
    every = F.hash(F.xxhash64(F.lit(_EVERY_TEXT)))
    found = (terms.join(F.broadcast(lexicon), "term").groupBy("key")
             .agg(F.sort_array(F.collect_set(F.hash("term"))).alias("terms"))
             .select("key", F.array_remove("terms", every).alias("terms")))
    found = found.select("*", *[_subset("terms", draw, SIZES[0]).alias(f"draw{draw}") for draw in range(DRAWS)])
    parts = [_part_of(f"draw{draw}", draw, size) for size in SIZES for draw in range(DRAWS)]
    alone = F.repeat(F.substring("key", 1, _PART), len(parts))
    return found.select("key", F.when(F.size("terms") == 0, alone).otherwise(F.concat(*parts)).alias("fingerprint"))


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are: 1 if equal, else the largest share of equal hashes among subsets of one size.

    Subsets in which neither text has a term don't count, and fewer than four
    that do count as four.
    """
    def part(fingerprint: Column, place: Column) -> Column:
        return F.substr(fingerprint, place * _PART + 1, F.lit(_PART))

    shares = []
    for level in range(len(SIZES)):
        places = F.sequence(F.lit(level * DRAWS), F.lit((level + 1) * DRAWS - 1))
        used = F.filter(places, lambda n: (part(left, n) != _NO_TERM) | (part(right, n) != _NO_TERM))
        same = F.filter(places, lambda n: (part(left, n) != _NO_TERM) & (part(left, n) == part(right, n)))
        shares.append(F.size(same) / F.greatest(F.size(used), F.lit(4)))
    return F.when(left == right, 1.0).otherwise(F.greatest(*shares))
