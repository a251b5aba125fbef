"""Benchmark items inside documents, also edited or paraphrased ones.

The pairs of neighbouring words of an item, without its most frequent ones, are its seeds.  A document
that holds enough of an item's seeds close together is compared with the item there by
Smith-Waterman alignment, which allows for changed, added and missing words.

How many seeds are enough follows from the least share of the item that counts as a copy.  A changed
or missing word breaks two pairs at most, and too many of them end the likeness.  So copies with
changed and missing words always keep enough seeds, whatever else the documents hold.  Only copies
with words added between most of the item's own can stay below.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .blocks import columns, text_blocks

#: Scores of two equal words, of two different ones, and of a word without partner.
SAME, CHANGED, MISSING = 2, -1, -1
#: Words of benchmark text that are looked for at a time, and the fewest words of an item.
BLOCK_WORDS, LEAST_WORDS = 2_000_000, 3
#: Places where documents and items share a seed that a task compares at once.
MOST_HITS = 2_000_000


def plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case words without punctuation, and each text's first position among them (plus the end)."""
    lists = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pN]+")
    words, offsets = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    return words.filter(pa.array(filled)), np.concatenate([[0], np.cumsum(filled)])[offsets - offsets[0]]


@dataclass
class Items:
    """A block of benchmark items: their ids, the distinct words, and each item as word numbers."""

    ids: list
    vocabulary: pa.Array
    words: list[np.ndarray]
    #: The distinct pairs of neighbouring words, where each one's places begin, and the places: item and position.
    pairs: np.ndarray
    begins: np.ndarray
    item: np.ndarray
    at: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple]) -> Items:
        words, starts = plain_words(pa.array([text for _, text in rows], pa.string()))
        coded = words.dictionary_encode()
        numbers = coded.indices.to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(rows), dtype=np.int32), np.diff(starts))
        first = np.flatnonzero((owner[1:] == owner[:-1]) & (np.diff(starts)[owner[1:]] >= LEAST_WORDS))
        pairs, which = np.unique(numbers[first] * len(coded.dictionary) + numbers[first + 1], return_inverse=True)
        first = first[np.argsort(which, kind="stable")]
        begins = np.concatenate([[0], np.cumsum(np.bincount(which, minlength=len(pairs)))])
        items = [numbers[start:stop].astype(np.int32) for start, stop in zip(starts[:-1], starts[1:])]
        return cls([item for item, _ in rows], coded.dictionary, items, pairs, begins, owner[first], (first - starts[owner[first]]).astype(np.int32))

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The texts' words as numbers (-1: in no item), their starts, and all pairs of the items: positions and numbers."""
        words, starts = plain_words(texts)
        numbers = pc.fill_null(pc.index_in(words, value_set=self.vocabulary), -1).to_numpy().astype(np.int64)
        at = np.flatnonzero((numbers[:-1] >= 0) & (numbers[1:] >= 0))
        at = at[~np.isin(at + 1, starts)]
        pairs = numbers[at] * len(self.vocabulary) + numbers[at + 1]
        near = np.searchsorted(self.pairs, pairs).clip(max=max(len(self.pairs) - 1, 0))
        hit = self.pairs[near] == pairs if len(self.pairs) else np.zeros(len(at), bool)
        return numbers, starts, at[hit], near[hit]

    def kept_pairs(self, least_share: float) -> np.ndarray:
        """How many pairs of each item any copy keeps whose words were only changed or left out."""
        lengths = np.array([len(words) for words in self.words], np.int64)
        edits = np.floor((1 - least_share) * SAME * lengths / (SAME - CHANGED) + 1e-9).astype(np.int64)
        return np.maximum(lengths - 1 - 2 * edits, 1)

    def seeds(self, counts: np.ndarray, least_share: float) -> Items:
        """The same items without the pairs that the documents (``counts``) hold most often: half as many as every copy keeps."""
        pair = np.repeat(np.arange(len(self.pairs)), np.diff(self.begins))
        order = np.lexsort((-counts[pair], self.item))
        sizes = np.bincount(self.item, minlength=len(self.ids))
        rank = np.empty(len(pair), np.int64)
        rank[order] = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rare = rank >= self.kept_pairs(least_share)[self.item] // 2
        begins = np.concatenate([[0], np.cumsum(np.bincount(pair[rare], minlength=len(self.pairs)))])
        return Items(self.ids, self.vocabulary, self.words, self.pairs, begins, self.item[rare], self.at[rare])

    def regions(self, starts: np.ndarray, at: np.ndarray, pairs: np.ndarray, least_share: float) -> Iterator[tuple[int, int, int, int]]:
        """Parts of the texts that hold enough seeds of an item: text, item, and first and last word, merged where they overlap."""
        places = np.diff(self.begins)[pairs]
        owner = np.searchsorted(starts, at, side="right") - 1
        ends = np.cumsum(places)
        kept, begin = self.kept_pairs(least_share), 0
        least = kept - kept // 2
        lengths = np.array([len(words) for words in self.words], np.int64)
        while begin < len(at):
            stop = int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + MOST_HITS, side="right"))
            if stop < len(at):  # whole texts only
                whole = int(np.searchsorted(owner, owner[stop]))
                stop = whole if whole > begin else int(np.searchsorted(owner, owner[stop], side="right"))
            sizes = places[begin:stop]
            hit = np.repeat(self.begins[pairs[begin:stop]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            text, item = np.repeat(owner[begin:stop], sizes), self.item[hit]
            shift = np.repeat(at[begin:stop] - starts[owner[begin:stop]], sizes) - self.at[hit]
            order = np.lexsort((shift, item, text))
            text, item, shift = text[order], item[order], shift[order]
            last = np.arange(len(order)) + least[item] - 1
            inside = np.flatnonzero(last < len(order))
            last = last[inside]
            near = (text[last] == text[inside]) & (item[last] == item[inside]) & (shift[last] - shift[inside] <= lengths[item[inside]] // 2)
            first, last = inside[near], last[near]
            margin = lengths[item[first]] // 4 + 2
            low, high = np.maximum(shift[first] - margin, 0), shift[last] + lengths[item[first]] + margin
            yield from _merged(zip(text[first].tolist(), item[first].tolist(), low.tolist(), high.tolist()))
            begin = stop


def _merged(parts: Iterable[tuple[int, int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """Sorted parts of texts, joined where those of the same text and item overlap."""
    before = None
    for part in parts:
        if before and part[:2] == before[:2] and part[2] <= before[3]:
            before = (*before[:3], max(before[3], part[3]))
        else:
            if before:
                yield before
            before = part
    if before:
        yield before


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score and the position in ``text`` after its last word."""
    slope = np.arange(len(text) + 1) * -MISSING
    row, best = np.zeros(len(text) + 1, np.int64), (0, 0)
    for word in item:
        step = np.maximum(row + MISSING, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(text == word, SAME, CHANGED))
        row = np.maximum.accumulate(step + slope) - slope
        at = int(row.argmax())
        best = max(best, (int(row[at]), at), key=lambda found: found[0])
    return best


def _most_score(known: np.ndarray) -> int:
    """What no alignment can exceed, by which words of the text the item has at all."""
    sums = np.concatenate([[0], np.cumsum(np.where(known, SAME, max(CHANGED, MISSING)))])
    return int((sums - np.minimum.accumulate(sums)).max())


def benchmark_blocks(
    documents: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text", least_share: float = 0.5
) -> Iterator[Items]:
    """The benchmark in blocks of bounded size, each with its seeds.

    Pairs are counted over all documents; each task sends one count for each pair of the block.
    """

    def count(items: Items):
        def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(items.pairs), np.int64)
            for block in text_blocks(batches):
                total += np.bincount(items.found(block.column("text"))[3], minlength=len(total))
            seen = np.flatnonzero(total)
            yield pa.record_batch({"pair": seen, "times": total[seen]})

        return partial

    def finished(rows: list[tuple]) -> Items:
        items, source = Items.of(rows), columns(documents, text=text).select(F.col("text").cast("string"))
        counts = np.zeros(len(items.pairs), np.int64)
        for pair, times in source.mapInArrow(count(items), "pair long, times long").groupBy("pair").agg(F.sum("times")).collect():
            counts[pair] = times
        return items.seeds(counts, least_share)

    rows, words = [], 0
    for row in columns(benchmark, item=item_id, text=item_text).where("text is not null").toLocalIterator():
        rows.append(tuple(row))
        words += row.text.count(" ") + 1
        if words >= BLOCK_WORDS:
            yield finished(rows)
            rows, words = [], 0
    if rows:
        yield finished(rows)


def matches(text: Column, items: Items, id_type: str, least_share: float = 0.5) -> Column:
    """An array of the items that the text holds: item_id, score, share, first_word and last_word.

    ``share`` is the score of the best alignment in the score of the whole item with itself;
    ``first_word`` and ``last_word`` count the text's words from 0.  Items with fewer than ``LEAST_WORDS``
    words are never found.  The seeds must have been chosen for the same ``least_share`` or a higher one.  Null and empty texts hold nothing.
    """

    def held(words: np.ndarray, item: int, parts: list[tuple[int, int]], known: np.ndarray) -> Iterator[dict]:
        own = items.words[item]
        least = least_share * SAME * len(own)
        known[own] = True
        near = [(start, stop) for start, stop in parts if _most_score(known[words[start:stop]]) >= least]
        known[own] = False
        found = [(*align(own, words[start:stop]), start) for start, stop in near]
        score, end, start = max(found, key=lambda best: best[0], default=(0, 0, 0))
        if found and score >= least:
            size = align(own[::-1], words[start : start + end][::-1])[1]
            share = score / (SAME * len(own))
            yield {"item_id": items.ids[item], "score": score, "share": share, "first_word": start + end - size, "last_word": start + end - 1}

    @F.arrow_udf(f"array<struct<item_id {id_type}, score int, share double, first_word int, last_word int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind, known = None, np.zeros(len(items.vocabulary) + 1, bool)  # the last one for words in no item, -1
        for texts in batches:
            lists: list[list[dict]] = []
            for block in text_blocks([pa.record_batch({"text": texts})]):
                numbers, starts, at, pairs = items.found(block.column("text"))
                rows: list[list[dict]] = [[] for _ in range(len(block))]
                for (row, item), parts in groupby(items.regions(starts, at, pairs, least_share), key=lambda part: part[:2]):
                    rows[row] += held(numbers[starts[row] : starts[row + 1]], item, [part[2:] for part in parts], known)
                lists += rows
            ids = pa.array(items.ids).type
            kind = kind or pa.list_(pa.struct({"item_id": ids, "score": pa.int32(), "share": pa.float64(), "first_word": pa.int32(), "last_word": pa.int32()}))
            yield pa.array(lists, kind)

    return find(text.cast("string"))


def find_benchmark(
    documents: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", least_share: float = 0.5
) -> DataFrame:
    """One row for each document and benchmark item that it holds: doc_id and the columns of ``matches``.

    Repeated rows are reported once each.  The documents are read twice for each block of items.
    """
    kind = benchmark.schema[item_id].dataType.simpleString()
    source, found = columns(documents, doc_id=doc_id, text=text), None
    for items in benchmark_blocks(documents, benchmark, text=text, item_id=item_id, item_text=item_text, least_share=least_share):
        block = source.select("doc_id", F.explode(matches(F.col("text"), items, kind, least_share)).alias("held")).select("doc_id", "held.*")
        found = block if found is None else found.unionAll(block)
    if found is None:
        empty = F.lit(None).cast(f"struct<item_id:{kind},score:int,share:double,first_word:int,last_word:int>").alias("held")
        found = source.where("false").select("doc_id", empty).select("doc_id", "held.*")
    return found
