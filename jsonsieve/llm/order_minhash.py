"""Fingerprints of documents that follow edit distance: order MinHash.

A plain MinHash sees which word sequences a text has, not their order. Here every k words
in a row (a k-mer) get the number of their earlier occurrences, each such pair has one
hash, and a fingerprint slot takes the pairs with the smallest hashes in the slot's range
of hash values. The chosen pairs are put back in text order before they are hashed
together, so moving a passage changes slots although no word has changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jsonsieve.llm.text import cut

#: Hashes have 63 bits, positions fewer than this many.
HASH_BITS, PLACE_BITS = 63, 31
#: Ids are told apart by at most this many cut points, and evenly between them.
CUTS = 4096
#: Longer words are taken character by character, as in scripts without spaces.
LONGEST_WORD = 32


def _named(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _pair(value: Column, place: Column) -> Column:
    return F.struct(F.shiftrightunsigned(value, 64 - HASH_BITS).alias("code"), place.alias("place"))


def _occurrences(kmers: Column) -> Column:
    """Hash and position of every k-mer by hash, where equal k-mers differ by their occurrence number."""
    jumps = F.array(*[F.lit(1 << b) for b in reversed(range(PLACE_BITS))])

    def numbered(pairs: Column) -> Column:
        # Equal k-mers now stand in a run, in text order. Halving jumps find where it begins.
        def later(x: Column, i: Column) -> Column:
            begin = F.aggregate(jumps, i, lambda at, jump: F.when(
                (at >= jump) & (F.get(pairs, at - jump)["code"] == x["code"]), at - jump).otherwise(at))
            return _pair(F.xxhash64(x["code"], i - begin), x["place"])

        return F.transform(pairs, lambda x, i: F.when(F.get(pairs, i - 1)["code"] == x["code"], later(x, i)).otherwise(x))

    return F.sort_array(_named(F.sort_array(kmers), numbered))


def _words(text: Column) -> Column:
    """What stands between white space, with the characters of very long words one by one."""
    words = F.split(text, r"[\x20\x09-\x0D]+")
    return F.when(text.rlike(rf"[^\x20\x09-\x0D]{{{LONGEST_WORD + 1}}}"), F.flatten(F.transform(words, lambda w: F.when(
        F.char_length(w) > LONGEST_WORD, F.split(w, "")).otherwise(F.array(w))))).otherwise(words)


def fingerprint(text: Column, k: int = 2, slots: int = 64) -> Column:
    """The fingerprint of a text as an array of ``slot:hash`` strings, in slot order.

    Words are what stands between white space; of words of more than ``LONGEST_WORD``
    characters each character counts as one. Each slot holds the hash of its two smallest
    pairs in text order, or of the only one; slots without a pair are left out.
    An empty text counts as one empty word, a text with fewer than ``k`` words as one k-mer.
    """
    kmers = lambda found: F.transform(F.sequence(F.lit(0), F.greatest(F.size(found) - k, F.lit(0))), lambda i: _pair(
        F.xxhash64(*[F.get(found, i + j) for j in range(k)]), i))
    slot = lambda pair: F.shiftright(pair["code"], HASH_BITS - slots.bit_length() + 1)
    smallest = lambda pairs: F.filter(pairs, lambda x, i: (i < 2) | (slot(F.get(pairs, i - 2)) != slot(x)))

    def signature(pairs: Column) -> Column:
        def joined(a: Column, i: Column) -> Column:
            b = F.get(pairs, i + 1)
            tuple_hash = F.when(b.isNull() | (slot(a) != slot(b)), F.xxhash64(a["code"])).when(
                a["place"] < b["place"], F.xxhash64(a["code"], b["code"])).otherwise(F.xxhash64(b["code"], a["code"]))
            return F.when(i.eqNullSafe(F.lit(0)) | (slot(F.get(pairs, i - 1)) != slot(a)), F.concat(
                F.hex(slot(a)), F.lit(":"), F.hex(F.shiftrightunsigned(tuple_hash, 32))))

        return F.filter(F.transform(pairs, joined), lambda x: x.isNotNull())

    pairs = _named(_words(text), lambda found: _occurrences(kmers(found)))
    return _named(_named(pairs, smallest), signature)


def likeness(a: Column, b: Column) -> Column:
    """Share of slots that agree, among those that either fingerprint has; 1 for two empty ones."""
    slot_count = F.size(F.array_union(F.transform(a, lambda s: F.substring_index(s, ":", 1)),
                                      F.transform(b, lambda s: F.substring_index(s, ":", 1))))
    return F.when(slot_count == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / slot_count)


def _range_of(doc_id: Column, cuts: list[int], parts: int) -> tuple[Column, Column]:
    """The stretch between two cut points that an id lies in, found by halving steps, and which
    of ``parts`` even parts of the stretch. Both rise with the id."""
    points = F.array(*[F.lit(c).cast("long") for c in cuts])
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(cuts).bit_length()))])
    stretch = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(points, at + step - 1) <= doc_id, at + step).otherwise(at))
    low, high = (F.get(points, stretch + i).cast("double") for i in (-1, 0))
    part = F.least(F.floor((doc_id - low) / (high - low) * parts), F.lit(parts - 1))
    return F.coalesce(stretch, F.lit(0)), F.coalesce(part, F.lit(0))


def compare_with_next(documents: DataFrame, k: int = 2, slots: int = 64, rows_per_range: int = 1000) -> DataFrame:
    """Fingerprints of every document, of an edited copy, and how alike they are.

    The edited copy ends in the beginning of the next document (ascending ``doc_id``; the
    first follows the last) instead of its own second half. Returns ``doc_id``, ``text``,
    ``edited``, ``fingerprint``, ``edited_fingerprint`` (arrays), ``near_edited`` and
    ``near_next``. Null texts count as empty. Repeated ids follow each other in an order
    set by their texts. Other columns are not carried. An empty table gives an empty result.

    Ids are cut into ranges of about ``rows_per_range`` documents, each ordered on its own;
    a copy of each range's first document stands at the end of the range before it. There are
    as many ranges as the table needs: cut points follow how ids are spread, and what lies
    between two of them is divided evenly.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = rows.count()
    ranges = n // rows_per_range + 1
    stretches = min(CUTS, ranges)
    cuts = rows.agg(F.percentile_approx("doc_id", [i / stretches for i in range(stretches + 1)], 10 * stretches)).first()[0]
    stretch, part = _range_of(F.col("doc_id"), sorted(set(cuts or [0])), -(-ranges // stretches))
    rows = rows.withColumn("range", F.struct(stretch.alias("stretch"), part.alias("part")))
    order = F.struct("doc_id", F.xxhash64("text").alias("version"))
    heads = cut(rows.groupBy("range").agg(F.min_by(F.struct("doc_id", "text"), order).alias("head")))  # a row for each range
    # The range before: in the same stretch, or the last one of the stretch before; before the first comes the last.
    ends = Window.partitionBy(F.lit(0))  # over a row for each stretch
    lasts = heads.groupBy("range.stretch").agg(F.max("range").alias("last")).select(
        "stretch", F.coalesce(F.lag("last").over(ends.orderBy("stretch")), F.max("last").over(ends)).alias("last"))
    within = Window.partitionBy("stretch").orderBy("range")
    guests = heads.withColumn("stretch", F.col("range.stretch")).join(F.broadcast(lasts), "stretch").select(
        "head.*", F.coalesce(F.lag("range").over(within), "last").alias("range"), F.lit(1).alias("guest"))
    following = Window.partitionBy("range").orderBy("guest", "doc_id", F.xxhash64("text"))
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    paired = rows.withColumn("guest", F.lit(0)).unionByName(guests).withColumn(
        "next_text", F.coalesce(F.lead("text").over(following), F.lit("")))
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    printed = paired.select("range", "guest", "doc_id", "text", edited.alias("edited")).withColumns({
        "fingerprint": fingerprint(F.col("text"), k, slots), "edited_fingerprint": fingerprint(F.col("edited"), k, slots)})
    return printed.withColumn("next_fingerprint", F.lead("fingerprint").over(following)).where("guest = 0").select(
        "doc_id", "text", "edited", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
