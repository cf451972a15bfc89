"""Groups spelling variants: every word's near words, its most frequent near form and the root of its forms.

Two words are near if one inserted, deleted or replaced letter turns one into the other.

1. Near words share the first or the last half of the shorter one.  Each word goes to the groups of its
   halves, once as the shorter and once as the longer word of a pair.
2. In a task, each pair of a position and a letter has a bitset over the words that have this letter
   there.  Reading a word letter by letter, recurrences keep four sets of words at once: those without
   an error so far, and those with a replaced letter or with positions shifted by one either way.
   One machine word covers 64 words of the vocabulary.
3. Words lie in the order of their frequency, so the first bit left over is the best form, and counting
   bits gives the number of near words.  No pair of words is ever written out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marthouse.llm.storage import written

#: A word is a longest run of these.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Letters of the words that one task holds, on average.
BLOCK_LETTERS = 1 << 20
#: A half shared by words of more letters than this is compared slice by slice, in several tasks.
SLICE_LETTERS = 1 << 19
#: Machine words that one step of the recurrences works on.
STEP_WORDS = 1 << 17
_ALL = np.uint64(2**64 - 1)
_ONE = np.uint64(1)


def words_of(docs: DataFrame, *keep: Column, text_col: str = "text") -> DataFrame:
    """One row with the columns ``keep`` and a ``word`` for every word of every text; only A-Z are lower-cased.

    Null texts and texts without letters have no words.
    """
    found = F.regexp_extract_all(docs[text_col], F.lit(LETTERS), F.lit(0))
    return (docs.select(*keep, F.explode(found).alias("word"))
            .withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))


def _position_sets(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, at: int, letters: int) -> np.ndarray:
    """For every letter the bitset of the words that have it at position ``at`` (from 0)."""
    rows = np.flatnonzero(lengths > at)
    sets = np.zeros((letters, (len(starts) + 63) // 64), np.uint64)
    np.bitwise_or.at(sets, (codes[starts[rows] + at], rows >> 6), _ONE << (rows & 63).astype(np.uint64))
    return sets


def _bits(flags: np.ndarray) -> np.ndarray:
    padded = np.zeros(-(-len(flags) // 64) * 64, bool)
    padded[:len(flags)] = flags
    return np.packbits(padded, bitorder="little").view(np.uint64)


def near_in_groups(codes: np.ndarray, letters: int, starts: np.ndarray, lengths: np.ndarray, base: int, group: np.ndarray,
                   last_half: np.ndarray, asks: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word the number of near words in its group and the first of them (a row number, or the row count).

    Words have ``base`` or ``base + 1`` letters and lie group by group.  Two of the longer ones are not
    compared: they meet in a group of a larger ``base``.  Groups of a ``last_half`` leave out words that
    share the first half too, as those meet in its group.  Words that ``asks`` are compared with those ``held``.
    """
    n = len(starts)
    new = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.append(new, n))
    first, end = np.repeat(new, sizes), np.repeat(new + sizes, sizes)
    ask = np.flatnonzero(asks & (end - first > 1))
    spans = ((end - 1) >> 6) - (first >> 6) + 1
    held_bits, short_bits = _bits(held), _bits(lengths == base)
    counts, best = np.zeros(n, np.int64), np.full(n, n)
    if not len(ask):
        return counts, best
    sets = [_position_sets(codes, starts, lengths, k, letters) for k in (0, 1)]
    cuts = np.searchsorted(np.cumsum(spans[ask]), np.arange(STEP_WORDS, int(spans[ask].sum()), STEP_WORDS))
    parts = []
    for rows in np.split(ask, np.unique(cuts)):
        # one entry for each machine word that holds a part of the row's group
        row = np.repeat(rows, spans[rows])
        place = np.arange(len(row)) - np.repeat(np.cumsum(spans[rows]) - spans[rows], spans[rows]) + (first[row] >> 6)
        mask = held_bits[place]
        mask &= np.where(place == first[row] >> 6, _ALL << (first[row] & 63).astype(np.uint64), _ALL)
        mask &= np.where(place == (end[row] - 1) >> 6, _ALL >> (63 - ((end[row] - 1) & 63)).astype(np.uint64), _ALL)
        none = np.zeros(len(row), np.uint64)
        parts.append([row, place, mask, none, none, none, mask])
    before = None
    for k in range(base):
        here, after = sets
        for part in parts:
            row, place, exact, replaced, missing, extra, half = part
            letter = codes[starts[row] + k]
            same = here[letter, place]
            missing = missing & before[letter, place] | exact if k else exact
            extra = (extra | exact) & after[letter, place]
            replaced = replaced & same | exact & ~same
            exact = exact & same
            part[2:] = exact, replaced, missing, extra, exact if k + 1 == base // 2 else half
        before, sets = here, [after, _position_sets(codes, starts, lengths, k + 2, letters)]
    for row, place, exact, replaced, missing, extra, half in parts:
        short = short_bits[place]
        longer = lengths[row] > base
        letter = codes[np.where(longer, starts[row] + base, starts[row])]
        near = np.where(longer, (missing & before[letter, place] | exact) & short, replaced & short | (extra | exact) & ~short)
        near &= np.where(last_half[row], ~half, _ALL)
        hit = np.flatnonzero(near)
        near, row = near[hit], row[hit]
        np.add.at(counts, row, np.bitwise_count(near).astype(np.int64))
        np.minimum.at(best, row, place[hit] * 64 + np.bitwise_count((near & (~near + _ONE)) - _ONE))
    return counts, best


FOUND = "word string, n_near long, form_n long, form string"


def _near(block: pa.Table) -> pa.Table:
    block = block.sort_by([("base", "ascending"), ("group", "ascending"), ("n", "descending"), ("word", "ascending")]).combine_chunks()
    base, group, last_half, asks, held, n = (block.column(c).to_numpy() for c in ("base", "group", "last_half", "asks", "held", "n"))
    words = block.column("word").to_pylist()
    letters, codes = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), return_inverse=True)
    lengths = np.array([len(w) for w in words])
    starts = np.cumsum(lengths) - lengths
    counts, best = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    bounds = [*np.flatnonzero(np.concatenate([[True], base[1:] != base[:-1]])).tolist(), len(words)]
    for a, b in zip(bounds, bounds[1:]):
        counts[a:b], best[a:b] = near_in_groups(codes, len(letters), starts[a:b], lengths[a:b], int(base[a]), group[a:b],
                                                last_half[a:b], asks[a:b], held[a:b])
        best[a:b] += a
    hit = np.flatnonzero(counts)
    word = block.column("word")
    return pa.table({"word": word.take(hit), "n_near": counts[hit], "form_n": n[best[hit]], "form": word.take(best[hit])})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (its near words), ``form`` (the most frequent one, of equal ones the first) and ``form_n``.

    ``words`` has distinct words without empty ones in ``word`` and their frequencies in ``n``.  Words without near words are left out.
    """
    size = F.length("word")
    as_pair = F.explode(F.array(*[F.struct((size - shorter).alias("base"), F.lit(last).alias("last_half"))
                                  for shorter in (0, 1) for last in (False, True)]))
    half = F.when(F.col("last_half"), F.expr("right(word, base - base div 2)")).otherwise(F.expr("left(word, base div 2)"))
    rows = (words.select("word", F.col("n").cast("long").alias("n"), as_pair.alias("as")).select("word", "n", "as.*").where("base > 0")
            .withColumn("group", F.xxhash64("base", "last_half", half)))
    crowded = (rows.groupBy("group").agg(F.ceil(F.sum(size) / SLICE_LETTERS).alias("slices")).where("slices > 1"))
    # a word asks in every slice of a crowded group and is held in its own
    own = F.expr("pmod(hash(word), slices)")
    meet = F.expr("""flatten(transform(sequence(0L, slices - 1), k -> if(k = own,
        array(struct(own as asking, own as holding, true as asks, true as held)),
        array(struct(own as asking, k as holding, true as asks, false as held), struct(k as asking, own as holding, false as asks, true as held)))))""")
    dealt = (rows.join(crowded, "group", "left").withColumn("slices", F.coalesce("slices", F.lit(1).cast("long"))).withColumn("own", own)
             .withColumn("meet", F.explode(meet)).select("word", "n", "base", "last_half", "meet.*",
                                                         F.xxhash64("group", "meet.asking", "meet.holding").alias("group")))
    blocks = 1 + (words.agg(F.sum(size)).first()[0] or 0) * 4 // BLOCK_LETTERS
    found = dealt.groupBy(F.pmod("group", F.lit(blocks)).alias("block")).applyInArrow(_near, FOUND)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it, for every row of ``forms`` (``word``, ``form``), which must not form circles.

    Each pass doubles the number of steps that all words have taken.
    """
    steps = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")), "roots")
        steps = moved.drop("moved")
        if not moved.where("moved").head(1):
            return steps


def variants(occurrences: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Spelling variants among the words of ``occurrences`` (one row for each time that a ``word`` occurs).

    Words of fewer than ``least_letters`` letters or with fewer than ``least_count`` occurrences are left out,
    null words too.  Returns ``word``, ``form`` (the near word with most occurrences, the first in the order of
    code points among equal ones, if it has at least ``ratio`` times the word's own; else null), ``root`` (the last form
    reached by following forms, the word itself if it has none), ``n``, ``n_near`` and ``form_n``.  An empty table gives none.
    """
    if ratio < 2:
        raise ValueError("forms must have at least twice as many occurrences")
    words = written(occurrences.where(F.length("word") >= max(1, least_letters)).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= least_count), "words")
    near = words.join(near_words(words), "word", "left")
    good = F.col("form_n") >= ratio * F.col("n")
    near = written(near.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                               F.when(good, F.col("form")).alias("form"), F.when(good, F.col("form_n")).alias("form_n")), "forms")
    return (near.join(roots(near.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
