"""Byte-pair encoding of whole texts, many at a time."""

from __future__ import annotations

import base64
import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: How byte-level BPE cuts a text before merging; part of the vocabulary's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Written out in a text, this mark is one token; its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"

#: A blank at an end of the text or beside other white space, or a mark, where a cut could change the tokens;
#: and white space in very long runs.
WHOLE_TEXT = r"^ | $| [\pZ\t-\r\x{85}]|[\pZ\t-\r\x{85}] |<\|endoftext\|>|[\pZ\t-\r\x{85}]{1000}"

#: White space in a run too long for the pattern's matcher.  A visible character after it takes the last blank along.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_BLANK = re.compile(rf"[{WHITE}]{{1000,}}(?=[{WHITE}]|\Z)")


class TextEncoder:
    """Encodes texts with the vocabulary of a rank file (one base64 token and its id per line).

    A token never spans a single blank between two visible characters: the blank begins the
    next token.  So texts are cut there, each distinct piece is encoded once and its ids are
    reused.  Texts with other blanks are encoded one by one.  The ids are those of the whole text.
    """

    def __init__(self, rank_file: str, remember: int = 300_000):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._ranks, self._mark = ranks, max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._remember, self._known = remember, {}
        self.token_bytes = np.zeros(self._mark + 1, np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)
        self.token_bytes[self._mark] = len(END_OF_TEXT)

    @cached_property
    def _blanks(self) -> tiktoken.Encoding:
        """Takes white space of any length as one piece."""
        return tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=self._ranks, special_tokens={})

    def _whole(self, text: str) -> np.ndarray:
        ids = []
        for number, part in enumerate(text.split(END_OF_TEXT)):
            ids += [self._mark] * (number > 0)
            start = 0
            for blank in LONG_BLANK.finditer(part):
                ids += self._encoding.encode_ordinary(part[start : blank.start()])
                ids += self._blanks.encode_ordinary(blank.group())
                start = blank.end()
            ids += self._encoding.encode_ordinary(part[start:])
        return np.array(ids, np.uint32)

    def _ids(self, pieces: list[str]) -> list[bytes]:
        if len(self._known) > self._remember:
            self._known = {}
        known, encode = self._known, self._encoding.encode_ordinary
        for piece in pieces:
            if piece not in known:
                known[piece] = np.array(encode(piece), np.uint32).tobytes()
        return [known[piece] for piece in pieces]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The token ids of each text; none for a null or empty one."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, WHOLE_TEXT).to_numpy(zero_copy_only=False)
        found: list[np.ndarray] = [np.empty(0, np.uint32)] * len(texts)
        for row in np.flatnonzero(whole):
            found[row] = self._whole(texts[row].as_py())
        rows = np.flatnonzero(~whole)
        if not len(rows):
            return found
        lists = pc.split_pattern(texts.take(pa.array(rows)), " ")
        starts = lists.offsets.to_numpy().astype(np.int64)
        words = lists.flatten()
        coded, first = words.dictionary_encode(), words.take(pa.array(starts[:-1])).dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        codes[starts[:-1]] = first.indices.to_numpy() + len(coded.dictionary)
        ids = self._ids([" " + word for word in coded.dictionary.to_pylist()]) + self._ids(first.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begins = np.cumsum(sizes) - sizes
        counts = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        flat = np.frombuffer(b"".join(ids), np.uint32)
        tokens = flat[np.repeat(begins[codes] - ends[:-1], counts) + np.arange(ends[-1])]
        for row, start, stop in zip(rows.tolist(), ends[starts[:-1]].tolist(), ends[starts[1:]].tolist()):
            found[row] = tokens[start:stop]
        return found


@lru_cache(maxsize=2)
def text_encoder(rank_file: str) -> TextEncoder:
    """One encoder for each rank file in a Python process."""
    return TextEncoder(rank_file)
