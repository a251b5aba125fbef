"""A trigram language model as a compact trie on disk, and the scores of documents under it.

The trie is cut into shards by the hash of a trigram's first word, or of its first two where the
first is so frequent that it could fill a shard alone.  A shard holds three levels: its words, the
words that follow each, and the words that follow each pair.  A node's children
stand together, sorted; Elias-Fano coded pointers give their range.  Executors map the files into
memory, so that a task reads only the pages its texts touch and holds no copy of the model.

Probabilities use interpolated absolute discounting: every context gives the mass that it keeps
back to the next shorter context, so its probabilities add up to one, but for rounding to a byte.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymetrics.session import new_work_dir

from . import elias_fano
from .blocks import columns, split_words, text_blocks

#: The end of a text, a token like any other, and what stands behind it.
END, NOTHING = np.uint64(0x9E3779B97F4A7C15), np.uint32(0)
#: Logarithms are kept in a byte, in steps of this part of a power of ten.
STEPS = 20
#: What a count is worth less in new text, after one or two words: the same everywhere, so that scores
#: don't depend on how the corpus is cut into shards.
DISCOUNT = 0.75
#: Text bytes whose trigrams are counted together before they are sent.
COUNTED_BYTES = 8 << 20
#: Trigrams of a shard that wait at least before they are merged with the others.
MERGED_ROWS = 4_000_000
#: About so many characters of training text for each shard.
SHARD_CHARS = 16_000_000

_ODD = np.uint64(0xD6E8FEB86659FD93)
_BYTES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)


def hash_words(words: pa.Array) -> np.ndarray:
    """64-bit hashes of words: the sum of a random number for each byte times a power for its place."""
    if not len(words):
        return np.empty(0, np.uint64)
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    starts, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
    powers = np.cumprod(np.full(sizes.max(), _ODD))
    places = np.arange(len(data), dtype=np.int32)
    places -= np.repeat(starts.astype(np.int32), sizes)
    parts = _BYTES[data]
    parts *= powers[places]
    sums = np.add.reduceat(parts, starts)
    return (sums ^ sums >> np.uint64(32)) * _ODD


def read_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, the two that follow each (32 bits of either, in one number), and the texts' ends."""
    words, starts = split_words(texts)
    ends = starts[1:] + np.arange(1, len(texts) + 1)
    tokens = np.full(len(words) + len(texts), END)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(texts)), np.diff(starts))] = hash_words(words)
    short = np.maximum(tokens >> np.uint64(32), np.uint64(1))
    following = np.zeros((2, len(tokens)), np.uint64)
    following[0, :-1], following[1, :-2] = short[1:], short[2:]
    following[0, ends - 1] = following[1, ends - 1] = NOTHING
    following[1, np.maximum(ends - 2, 0)] = NOTHING
    return tokens, following[0] << np.uint64(32) | following[1], ends


def _merged(first: np.ndarray, rest: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct trigrams in order, with their summed counts."""
    order = np.lexsort((rest, first))
    first, rest = first[order], rest[order]
    new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])))
    return first[new], rest[new], np.add.reduceat(times[order], new)


def _shards(first: np.ndarray, rest: np.ndarray, bits: int, frequent: np.ndarray) -> np.ndarray:
    """The shard of each trigram: by its first word, or by the first two where the first is among the ``frequent`` ones (in order)."""
    if len(frequent):
        often = frequent[np.searchsorted(frequent, first).clip(max=len(frequent) - 1)] == first
        first = np.where(often, (first ^ rest >> np.uint64(32)) * _ODD, first)
    return (first >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)


def _log_sum(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The decimal logarithms of sums of numbers given by theirs; ``one`` must be finite."""
    return np.logaddexp(one * np.log(10), other * np.log(10)) / np.log(10)


def _code(share: np.ndarray) -> np.ndarray:
    return np.rint(-np.log10(share) * STEPS).clip(0, 255).astype(np.uint8)


def _children(parents: np.ndarray, parent_count: int, times: np.ndarray) -> dict[str, np.ndarray]:
    """Pointers, back-off weights and probabilities of the nodes whose parents are given in order."""
    number = np.bincount(parents, minlength=parent_count)
    total = np.bincount(parents, times, parent_count)
    level = {f"pointer_{name}": part for name, part in elias_fano.encode(np.concatenate([[0], np.cumsum(number)])).items()}
    backoff = np.where(number > 0, DISCOUNT * number / np.maximum(total, 1), 1.0)
    return level | {"backoff": _code(backoff), "share": _code((times - DISCOUNT) / total[parents])}


def build_shard(first: np.ndarray, rest: np.ndarray, times: np.ndarray) -> dict[str, np.ndarray]:
    """All arrays of a shard's trie from its distinct trigrams in order."""
    second = rest >> np.uint64(32)
    words = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
    word = np.cumsum(np.append(False, first[1:] != first[:-1]))
    pairs = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (second[1:] != second[:-1])))
    pair_times = np.add.reduceat(times, pairs)
    real = second[pairs] != NOTHING
    triples = np.flatnonzero((rest & np.uint64(0xFFFFFFFF)) != NOTHING)
    pair = np.searchsorted(pairs[real], triples, side="right") - 1
    levels = {"two": _children(word[pairs][real], len(words), pair_times[real]), "three": _children(pair, int(real.sum()), times[triples])}
    arrays = {f"{level}_{name}": part for level, parts in levels.items() for name, part in parts.items()}
    counts = np.add.reduceat(times, words)
    return arrays | {
        "words": first[words], "counts": counts.astype(np.min_scalar_type(int(counts.max()))),
        "two_next": second[pairs][real].astype(np.uint32), "three_next": rest[triples].astype(np.uint32),
    }


@lru_cache(maxsize=4096)
def _open(folder: str, shard: int) -> dict[str, np.ndarray] | None:
    """A shard's arrays, mapped from its file; None if no word falls into it."""
    try:
        whole = np.memmap(f"{folder}/{shard}.trie", np.uint8, "r")
    except FileNotFoundError:
        return None
    names = np.frombuffer(whole[8 : 8 + int(whole[:8].view(np.int64)[0])], np.uint8).tobytes().decode().split("\n")
    arrays = {}
    for name, kind, start, size in (line.split() for line in names):
        arrays[name] = whole[int(start) : int(start) + int(size)].view(kind)
    return arrays


def _save(folder: str, shard: int, arrays: dict[str, np.ndarray]) -> None:
    """Write a shard's arrays to one file, which appears only when complete, also if a task runs twice."""
    start, lines = 1 << 12, []
    for name, part in arrays.items():
        lines.append(f"{name} {part.dtype.str} {start} {part.nbytes}")
        start += -(-part.nbytes // 8) * 8
    head = "\n".join(lines).encode()
    os.makedirs(folder, exist_ok=True)
    part_file = f"{folder}/{shard}.{os.getpid()}.{np.random.default_rng().integers(2**62)}.part"
    with open(part_file, "wb") as out:
        out.write(np.array([len(head)], np.int64).tobytes() + head)
        for line, part in zip(lines, arrays.values()):
            out.seek(int(line.split()[2]))
            out.write(part.tobytes())
    os.replace(part_file, f"{folder}/{shard}.trie")


def _find(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Search each wanted value among the sorted ``values[low:high]``: its index, and whether it is there."""
    end, low = high, low.copy()
    for _ in range(int((high - low).max(initial=0)).bit_length()):
        middle = low + high >> 1
        less = (low < high) & (values[np.minimum(middle, len(values) - 1)] < wanted)
        low, high = np.where(less, middle + 1, low), np.where(less, high, np.minimum(middle, high))
    at = np.minimum(low, max(len(values) - 1, 0))
    return at, (low < end) & (values[at] == wanted) if len(values) else np.zeros(len(low), bool)


@dataclass(frozen=True)
class NgramTrie:
    """A stored model: its folder, the bits that choose a shard, and totals over the training tokens."""

    folder: str
    shard_bits: int
    tokens: int
    words: int
    discount: float
    #: Words whose trigrams lie in many shards: hashes in order, counts, and logarithms of the back-off weights.
    frequent: np.ndarray
    frequent_counts: np.ndarray
    frequent_backoff: np.ndarray

    def _pointers(self, arrays: dict[str, np.ndarray], level: str, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        code = {name: arrays[f"{level}_pointer_{name}"] for name in ("low", "high", "ranks", "shift")}
        return elias_fano.decode(code, at), elias_fano.decode(code, at + 1)

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """For each text: tokens, known tokens, and the logarithms of its probability by single counts and by the model."""
        tokens, following, ends = read_tokens(texts)
        counts = np.zeros(len(tokens), np.int64)
        # logarithms for words that start a pair or triple here; -inf where the trie lacks it
        two, three = np.full(len(tokens), -np.inf), np.full(len(tokens), -np.inf)
        after_one, after_two = np.zeros(len(tokens)), np.zeros(len(tokens))
        order = np.argsort(tokens)
        shards = _shards(tokens[order], following[order], self.shard_bits, self.frequent)
        by_shard = np.argsort(shards, kind="stable")
        order, shards = order[by_shard], shards[by_shard]
        cuts = np.flatnonzero(np.append(True, shards[1:] != shards[:-1])) if len(shards) else []
        for start, stop in zip(cuts, np.append(cuts, len(shards))[1:]):
            arrays, at = _open(self.folder, int(shards[start])), order[start:stop]
            if arrays is None:
                continue
            own = tokens[at]
            new = np.append(True, own[1:] != own[:-1])
            wanted = own[new]
            node = np.searchsorted(arrays["words"], wanted).clip(max=len(arrays["words"]) - 1)
            known = arrays["words"][node] == wanted
            begin, end = self._pointers(arrays, "two", node)
            word = np.cumsum(new) - 1
            kept = known[word]
            at, word = at[kept], word[kept]
            counts[at] = arrays["counts"][node][word]
            after_one[at] = arrays["two_backoff"][node][word] / -STEPS
            pair, there = _find(arrays["two_next"], begin[word], end[word], (following[at] >> np.uint64(32)).astype(np.uint32))
            at, pair = at[there], pair[there]
            two[at], after_two[at] = arrays["two_share"][pair] / -STEPS, arrays["three_backoff"][pair] / -STEPS
            triple, there = _find(arrays["three_next"], *self._pointers(arrays, "three", pair), following[at].astype(np.uint32))
            three[at[there]] = arrays["three_share"][triple[there]] / -STEPS
        if len(self.frequent):  # their shards know only a part of their occurrences
            number = np.searchsorted(self.frequent, tokens).clip(max=len(self.frequent) - 1)
            often = np.flatnonzero(self.frequent[number] == tokens)
            number = number[often]
            two[often] += np.log10(np.maximum(counts[often], 1) / self.frequent_counts[number])
            counts[often], after_one[often] = self.frequent_counts[number], self.frequent_backoff[number]
        begins = np.append(0, ends[:-1])
        unknown = max(self.discount * self.words, 1) / max(self.tokens, 1)
        model = np.log10(np.where(counts > 0, (counts - self.discount) / max(self.tokens, 1), unknown))
        # a word's probability after one word, then after two, where the text has that many before it
        second, third = np.ones(len(tokens), bool), np.ones(len(tokens), bool)
        second[begins] = third[begins] = third[np.minimum(begins + 1, len(tokens) - 1)] = False
        second, third = np.flatnonzero(second), np.flatnonzero(third)
        model[second] = _log_sum(after_one[second - 1] + model[second], two[second - 1])
        model[third] = _log_sum(after_two[third - 2] + model[third], three[third - 2])
        base = np.log10((counts + 1) / (self.tokens + self.words + 1))
        return {
            "n_tokens": ends - begins, "n_known": np.add.reduceat((counts > 0).astype(np.int64), begins),
            "base_score": np.add.reduceat(base, begins), "score": np.add.reduceat(model, begins),
        }


def _frequent_words(source: DataFrame, bits: int) -> np.ndarray:
    """Hashes, in order, of all words that make up the share of a mean shard in the texts, and perhaps some of half that share.

    Each block reports only words with half that share of it, which can't miss half of such a word's occurrences.
    """
    share = 0.5 ** (bits + 1)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, most=COUNTED_BYTES):
            words, times = np.unique(hash_words(split_words(block.column("text"))[0]), return_counts=True)
            often = times >= share * times.sum()
            # the end of a text stands for all words
            yield pa.record_batch({"word": np.append(words[often], END).view(np.int64), "times": np.append(times[often], times.sum()).astype(np.int64)})

    counted = source.mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    times = dict(counted.orderBy(F.desc("times")).limit((2 << bits) + 1).collect())
    total = times.pop(int(END.view(np.int64)), 0)
    return np.sort(np.array([word for word, seen in times.items() if seen >= share * total], np.int64).view(np.uint64))


def train_trie(documents: DataFrame, *, text: str = "text", folder: str | None = None) -> NgramTrie:
    """Count the trigrams of all texts and store the trie; words are lower-cased (A-Z) and split at white space.

    ``folder`` must be one that the executors can open as files, by default a new one below
    ``spark.checkpoint.dir``.  Each task sums the trigrams of a block of text before they are
    shuffled, so a frequent trigram costs one entry for each block.  A shard's blocks are merged as
    they arrive, so a task holds little more than its distinct trigrams.  Null texts count as empty.
    """
    place = urlsplit(folder or new_work_dir(documents.sparkSession, "trie"))
    if place.scheme not in ("", "file"):
        raise ValueError(f"the trie needs a folder that executors can open as files, not {place.geturl()}")
    source = columns(documents, text=text).withColumn("text", F.col("text").cast("string"))
    characters = source.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = max(characters // SHARD_CHARS, 0).bit_length()
    frequent = _frequent_words(source, bits) if bits else np.empty(0, np.uint64)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, most=COUNTED_BYTES):
            first, rest, _ = read_tokens(block.column("text"))
            first, rest, times = _merged(first, rest, np.ones(len(first), np.int64))
            shards = _shards(first, rest, bits, frequent)
            by_shard = np.argsort(shards, kind="stable")
            first, rest, times, shards = first[by_shard], rest[by_shard], times[by_shard], shards[by_shard]
            cuts = np.flatnonzero(np.append(True, shards[1:] != shards[:-1]))
            planes = lambda part, kind: np.ascontiguousarray(part.astype(kind).view(np.uint8).reshape(len(part), -1).T).tobytes()  # alike bytes together: they compress
            ranges = list(zip(cuts, np.append(cuts[1:], len(shards))))
            yield pa.record_batch({
                "shard": shards[cuts], "first": [planes(first[a:b], "<u8") for a, b in ranges],
                "rest": [planes(rest[a:b], "<u8") for a, b in ranges], "times": [planes(times[a:b], "<u4") for a, b in ranges],
            })

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, parts, waiting, held = {"first": "<u8", "rest": "<u8", "times": "<u4"}, [], 0, 0
        merge = lambda: _merged(*(np.concatenate(part) for part in zip(*parts)))
        for batch in batches:
            shard = batch.column("shard")[0].as_py()
            for row in zip(*(batch.column(name) for name in kinds)):
                first, rest, times = (
                    np.ascontiguousarray(np.frombuffer(part.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel() for part, kind in zip(row, kinds.values())
                )
                parts.append((first, rest, times.astype(np.int64)))
                waiting += len(first)
                if waiting > max(held, MERGED_ROWS):
                    parts = [merge()]
                    waiting, held = 0, len(parts[0][0])
        arrays = build_shard(*merge())
        _save(place.path, shard, arrays)
        counts = arrays["counts"].astype(np.int64)
        kept = counts * 10 ** (arrays["two_backoff"] / -STEPS)
        often = np.isin(arrays["words"], frequent)
        own = counts[~often]
        yield pa.record_batch({
            "word": pa.array(np.append(arrays["words"][often], np.uint64(0)).view(np.int64), mask=np.append(np.zeros(often.sum(), bool), True)),
            "tokens": np.append(counts[often], own.sum()), "kept": np.append(kept[often], 0.0),
            **{name: np.append(np.zeros(often.sum(), np.int64), number) for name, number in (("words", len(own)), ("once", (own == 1).sum()), ("twice", (own == 2).sum()))},
        })

    counted = source.mapInArrow(count, "shard long, first binary, rest binary, times binary")
    built = counted.groupBy("shard").applyInArrow(build, "word long, tokens long, kept double, words long, once long, twice long")
    sums = built.groupBy("word").agg(*(F.sum(name).alias(name) for name in built.columns[1:])).collect()
    spread = sorted((row.word % 2**64, row.tokens, row.kept) for row in sums if row.word is not None)
    words, once, twice = (sum(row[name] for row in sums) for name in ("words", "once", "twice"))
    once, twice = (number + sum(times == seen for _, times, _ in spread) for seen, number in ((1, once), (2, twice)))
    return NgramTrie(
        place.path, bits, sum(row.tokens for row in sums), words + len(spread), min(max(once / max(once + 2 * twice, 1), 0.1), 0.95),
        np.array([word for word, _, _ in spread], np.uint64), np.array([times for _, times, _ in spread], np.int64),
        np.log10(np.array([kept / times for _, times, kept in spread])),
    )


def score_texts(documents: DataFrame, trie: NgramTrie, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score (log10 probability) of every row; all unknown words count as one.

    Each text ends with one more token; a null text has only that.  No shuffle.
    """
    source = columns(documents, doc_id=doc_id, text=text).withColumn("text", F.col("text").cast("string"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.record_batch({"doc_id": block.column("doc_id"), **trie.score(block.column("text"))})

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
