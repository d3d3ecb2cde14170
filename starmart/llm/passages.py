"""Passages that repeat across documents, found by shared runs of words.

Line breaks say little about copied passages, which often start and end inside a line, so texts are
compared word by word.  This takes two steps.  First, of every ``WINDOW`` neighbouring runs of
``SEED`` words the one of the smallest hash is a seed.  Two texts with ``LEAST`` words in a row in
common have a seed in common, wherever the words stand.  Then, around the shared seeds, every run of
``SHINGLE`` words is looked up in the documents of smaller ids, which gives the passages' exact ends.

Passages of which single words were changed are runs with small gaps.  They are joined as long as
the whole is similar enough to its copy.  Such a near copy always has ``LEAST`` words in a row
unchanged somewhere, unless it is hardly longer than that or the similarity asked for is below 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.hot_keys import join_members
from starmart.llm.scratch import Scratch

LEAST = 20  # words in a row that make a passage
SEED = 8
WINDOW = LEAST - SEED + 1
SHINGLE = 5
_ROWS = 200_000  # of one batch sent on

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += 32  # A-Z to a-z
_FOLD[:33] = 0
_RANDOM = np.random.default_rng(20).integers(1, 2**63, 4096 + 16, dtype=np.uint64) * 2 + 1
_BY_PLACE, _BY_WORD = _RANDOM[:4096], _RANDOM[4096:]

_SEEDS = pa.schema([("seed", pa.int64()), ("doc", pa.int64()), ("word", pa.int32())])
_SHINGLES = pa.schema(
    [
        ("shingle", pa.int64()), ("doc", pa.int64()), ("word", pa.int32()),
        ("first", pa.int32()), ("start", pa.int32()), ("size", pa.int32()),
    ]
)
_PASSAGES = pa.schema([(c, pa.int64()) for c in ("doc", "start", "end", "kept_in")])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _BY_WORD[15]
    return x ^ (x >> np.uint64(29))


def _words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and where the words start in the UTF-8 text, with the text's end."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    letters = data > 32
    starts = np.flatnonzero(letters & ~np.concatenate(([False], letters[:-1])))
    places = np.append(starts, len(data))
    if not len(starts):
        return np.zeros(0, np.uint64), places
    # A word's hash: its bytes, each times a number that depends on the place in the word.
    word = np.cumsum(np.bincount(starts, minlength=len(data))) - 1
    place = np.arange(len(data)) - starts[np.maximum(word, 0)]
    weighed = _FOLD[data] * _BY_PLACE[place & 4095]
    return _mixed(np.add.reduceat(weighed, starts)), places


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of so many words."""
    n = max(0, len(words) - length + 1)
    return _mixed(sum(words[i : n + i] * _BY_WORD[i] for i in range(length)))


def _seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the seeds of a text of at least ``LEAST`` words."""
    runs = _runs(words, SEED)
    least = np.lib.stride_tricks.sliding_window_view(runs, WINDOW).argmin(axis=1)
    at = np.unique(least + np.arange(len(least)))
    return runs[at], at


def _around(seeds: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places may belong to a passage that holds some of the shared seeds.

    Words between the changes of a near copy may have no seed.  Up to ``LEAST`` such words cost a
    similarity of 0.8 at least 21 unbroken shingles elsewhere, and these do have seeds.
    """
    seeds = np.unique(seeds)
    new = np.flatnonzero(np.diff(seeds) > 2 * LEAST) + 1
    first, last = seeds[np.append(0, new)], seeds[np.append(new, len(seeds)) - 1]
    unbroken = last - first + SEED + 2 * WINDOW - SHINGLE + 1
    reach = WINDOW + SEED + LEAST * (unbroken // 21)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, np.clip(first - reach, 0, n), 1)
    np.add.at(edges, np.clip(last + reach, 0, n), -1)
    return np.flatnonzero(np.cumsum(edges[:-1]) > 0)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Join tuples of equally long columns to batches of a useful size."""
    held, size = [], 0

    def joined() -> pa.RecordBatch:
        columns = (np.concatenate(c) for c in zip(*held, strict=True))
        arrays = [pa.array(c.astype(f.type.to_pandas_dtype())) for c, f in zip(columns, schema)]
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    for row in rows:
        held.append(row)
        size += len(row[0])
        if size >= _ROWS:
            yield joined()
            held, size = [], 0
    if held:
        yield joined()


def _find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words, _ = _words(text.as_py())
                if len(words) >= LEAST:
                    hashes, at = _seeds(words)
                    yield hashes.view(np.int64), np.full(len(at), doc), at

    return _batches(rows(), _SEEDS)


def _find_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for doc, text, seeds in zip(batch.column(0).to_pylist(), *batch.columns[1:], strict=True):
                words, places = _words(text.as_py())
                shingles = _runs(words, SHINGLE).view(np.int64)
                at = _around(seeds.values.to_numpy(), len(shingles))
                found = shingles[at]
                _, first, which = np.unique(found, return_index=True, return_inverse=True)
                size = places[at + SHINGLE] - places[at]
                # Differences are mostly small or zero, which takes little room when stored.
                yield found, np.full(len(at), doc), at, at[first][which] - at, places[at], size

    return _batches(rows(), _SHINGLES)


class _Stretch:
    """Shingles ``a`` to ``b`` of a document's shared ones: unbroken runs, joined over gaps."""

    __slots__ = ("a", "b", "lost", "longest", "left", "right")

    def __init__(self, a: int, b: int) -> None:
        self.a, self.b, self.lost, self.longest = a, b, 0, b - a
        self.left: dict[int, int] | None = None
        self.right: dict[int, int] | None = None


def _joined(
    one: _Stretch, two: _Stretch, word: np.ndarray, kept: np.ndarray, at: np.ndarray, similarity: float
) -> bool:
    """Append ``two`` to ``one`` if both together are similar to one stretch of a kept document."""
    common = two.b - one.a
    gap = int(word[two.a] - word[one.b - 1]) - 1
    most = common / similarity - common - one.lost - two.lost
    if gap > most:
        return False
    for s in (one, two):
        if s.left is None:  # the first and the last shingle kept by each document
            docs, places = kept[s.a : s.b].tolist(), at[s.a : s.b].tolist()
            s.right = dict(zip(docs, places, strict=True))
            s.left = dict(zip(reversed(docs), reversed(places), strict=True))
            own = word[s.a : s.b].tolist()
            ends = dict(zip(docs, own, strict=True))
            begins = dict(zip(reversed(docs), reversed(own), strict=True))
            # Where the stretch's own first and last shingle would stand in that document.
            s.right = {d: p + own[-1] - ends[d] for d, p in s.right.items()}
            s.left = {d: p - begins[d] + own[0] for d, p in s.left.items()}
    there = [two.left[d] - one.right[d] - 1 for d in one.right.keys() & two.left.keys()]
    there = [g for g in there if g >= 0]
    if not there or gap + min(there) > most:
        return False
    one.lost += two.lost + gap + min(there)
    length = int(word[two.b - 1] - word[two.a]) + 1 + gap
    one.right = {d: p + length for d, p in one.right.items()} | two.right
    one.left = {d: p - int(word[two.a] - word[one.a]) for d, p in two.left.items()} | one.left
    one.b, one.longest = two.b, max(one.longest, two.longest)
    return True


def _passages_of(
    word: np.ndarray, start: np.ndarray, size: np.ndarray, kept: np.ndarray, at: np.ndarray,
    similarity: float,
) -> list[tuple[int, int, int]]:
    """Start, end and keeping document of the passages that a document's shared shingles form."""
    end = start + size
    breaks = np.flatnonzero(np.diff(word) > 1) + 1
    bounds = [0, *breaks.tolist(), len(word)]
    stretches: list[_Stretch] = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        stretches.append(_Stretch(a, b))
        while len(stretches) > 1 and _joined(*stretches[-2:], word, kept, at, similarity):
            stretches.pop()
    spans: list[list[int]] = []
    for s in stretches:
        if s.longest + SHINGLE - 1 >= LEAST:
            if spans and start[s.a] <= end[spans[-1][1] - 1]:
                spans[-1][1] = s.b
            else:
                spans.append([s.a, s.b])
    found = []
    for a, b in spans:
        docs, counts = np.unique(kept[a:b], return_counts=True)
        found.append((int(start[a]), int(end[b - 1]), int(docs[counts.argmax()])))
    return found


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8
) -> DataFrame:
    """Passages that a document shares with one of a smaller id.

    Returns the document's id, ``start`` and ``end`` (bytes of the UTF-8 text, the end exclusive)
    and ``kept_in``, the id of the document that keeps the passage, or most of it.  Every run of at
    least ``LEAST`` words that an earlier document holds too is reported whole, and passages that
    touch form one.  A passage goes on over changed words while the Jaccard similarity of its
    five-word shingles and the kept ones is at least ``similarity``.  Case and white space do not
    count.  Repeats within one document are left alone, and so are shorter runs, such as headings
    and licence lines.  Null, empty and short texts and rows without an id have no passages; rows
    that share an id count as one document.  Ids must be whole numbers.  Other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.where("id IS NOT NULL")
    # A copy shares every run of words with its original, so searching it would cost most.
    copies = _exact_copies(rows, scratch)
    seeds = scratch.store(rows.mapInArrow(_find_seeds, "seed long, doc long, word int"))
    shared = scratch.store(_in_several(seeds, "seed").select("seed"))
    places = seeds.join(shared, "seed").groupBy("doc").agg(F.collect_list("word").alias("seeds"))
    places = places.join(copies, "doc", "left_anti")
    shingles = scratch.store(
        rows.join(places, F.col("id") == F.col("doc"))
        .select("id", "text", "seeds")
        .mapInArrow(
            _find_shingles, "shingle long, doc long, word int, first int, start int, size int"
        )
    )
    for done in (seeds, shared):
        scratch.drop(done)
    # All rows of a document and shingle have the same first place, so ties do not matter.
    kept = scratch.store(_in_several(shingles, "shingle", F.min_by(F.col("word") + F.col("first"), "doc").alias("at")))
    repeats = shingles.drop("first").join(kept, "shingle").where("doc > kept").drop("shingle")

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_documents(batches):
            doc, *columns = (table.column(c).to_numpy() for c in _REPEAT)
            cuts = [0, *(np.flatnonzero(np.diff(doc)) + 1).tolist(), len(doc)]
            found = [
                (int(doc[a]), *passage)
                for a, b in zip(cuts[:-1], cuts[1:], strict=True)
                for passage in _passages_of(*(c[a:b] for c in columns), similarity)
            ]
            if found:
                arrays = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=_PASSAGES)

    ordered = repeats.select(*_REPEAT).repartition("doc").sortWithinPartitions("doc", "word")
    found = ordered.mapInArrow(join_up, "doc long, start long, end long, kept_in long")
    return scratch.store(found.unionByName(copies)).toDF(id_col, "start", "end", "kept_in")


def _exact_copies(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Whole texts that a smaller id has too, as passages.

    Ids with several different texts are left out.
    """
    blank = F.lit("".join(map(chr, range(33))))
    bare = F.btrim("text", blank)
    start = F.octet_length("text") - F.octet_length(F.ltrim("text", blank))
    texts = rows.select(
        "id",
        F.struct(F.xxhash64("text"), F.xxhash64(F.lit(1), "text"), F.length("text")).alias("key"),
        start.cast("long").alias("start"),
        (start + F.octet_length(bare)).cast("long").alias("end"),
        # No more words than needed are split off, as an array of all would be larger than the text.
        (F.size(F.split(bare, r"[\x00-\x20]+", LEAST)) == LEAST).alias("long_enough"),
    )
    single = texts.groupBy("id").agg(
        F.min("key").alias("key"),
        F.max("key").alias("last"),
        *[F.min(c).alias(c) for c in ("start", "end", "long_enough")],
    )
    single = scratch.store(single.where("key = last AND long_enough").drop("last", "long_enough"))
    firsts = single.groupBy("key").agg(F.min("id").alias("kept_in"), F.max("id").alias("last"))
    found = join_members(single, firsts.where("kept_in < last").drop("last"), "key")
    found = found.where("id > kept_in").select(F.col("id").alias("doc"), "start", "end", "kept_in")
    return scratch.store(found)


_REPEAT = ("doc", "word", "start", "size", "kept", "at")


def _in_several(rows: DataFrame, key: str, *more: Column) -> DataFrame:
    """Keys that more than one document has, with the smallest document as ``kept``."""
    ends = rows.groupBy(key).agg(F.min("doc").alias("kept"), F.max("doc").alias("last"), *more)
    return ends.where("kept < last").drop("last")


def _whole_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup rows that are sorted by ``doc`` so that no document is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        doc = batch.column("doc").to_numpy()
        last = int(np.searchsorted(doc, doc[-1]))  # where the last document starts
        if held and (last or held[-1].column("doc")[-1].as_py() != doc[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def cut_passages(
    docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without the given passages; columns, and texts without passages, stay."""
    spans = passages.groupBy(F.col(id_col).alias("_id")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_spans")
    )
    raw = F.col(text_col).cast("binary")
    # What stays lies between the end of one passage and the start of the next.
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col("_spans.end"))
    starts = F.concat(F.col("_spans.start"), F.array(F.octet_length(raw).cast("long")))
    kept = F.zip_with(
        ends,
        starts,
        lambda a, b: F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")).cast("string"),
    )
    text = F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(F.array_join(kept, ""))
    joined = docs.join(spans, docs[id_col] == spans["_id"], "left")
    return joined.withColumn(text_col, text).select(*docs.columns)
