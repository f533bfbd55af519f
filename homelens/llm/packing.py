"""Packing tokenised documents into fixed-length training sequences.

Each task packs the documents of its partition online. A document gives full sequences
of its own while it is long enough; its remainder goes to the fill level at which the
sum of the squared counts of open sequences per level grows least (sum-of-squares
packing). The level array is the whole state besides the open sequences. Sequences still
open at the end of a partition are emptied into each other by cutting their pieces, and
the last tokens are cut into sequences whose lengths are powers of two, which need no
padding. No rows are exchanged between tasks.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from homelens.llm.words import ranges, split_words, text_slices

Piece = tuple[int, int, int]  # document, start, length


class WordTokenizer:
    """Token ids of texts through a tokenizer that never joins words across white space.

    Each distinct word of a slice is tokenised once. Words made of Latin letters with
    trailing punctuation, nearly all of them, skip the general normaliser and splitter:
    letters and punctuation go straight to the merge model, and their ids are remembered.
    All other words take the tokenizer's full path.
    """

    LETTERS = "".join(map(chr, (*range(97, 123), *range(0xDF, 0xF7), *range(0xF8, 0x100))))
    MARKS = "!#$%&*+,-./:;=?@^_|~()"

    def __init__(self, path: str, keep: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters_only = re.compile(f"[{self.LETTERS}]*").fullmatch
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.bytes_as_letters = str.maketrans({c: split(c)[0][0] for c in self.LETTERS + self.MARKS})
        self.known: dict[str, bytes] = {"": b""}
        self.keep = keep

    def run_ids(self, runs: pa.Array) -> np.ndarray:
        """Packed ids of runs of plain letters or of marks; None for any other run."""
        distinct = runs.dictionary_encode()
        texts = distinct.dictionary.to_pylist()
        known, model, letters = self.known, self.tokenizer.model, self.bytes_as_letters
        codes = [known.get(text) for text in texts]
        for i, text in enumerate(texts):
            if codes[i] is None and (text[0] in self.MARKS or self.letters_only(text)):
                ids = array("I", [t.id for t in model.tokenize(text.translate(letters))])
                codes[i] = known[text] = ids.tobytes()
        return np.array([*codes, None], object)[distinct.indices.to_numpy()]

    def word_ids(self, words: pa.Array) -> list[bytes]:
        """The ids of each word, packed as 32-bit integers."""
        if len(self.known) > self.keep:
            self.known = {"": b""}
        stems = pc.utf8_rtrim(words, characters=self.MARKS)
        marks = pc.utf8_ltrim(words, characters=self.LETTERS + self.LETTERS.upper())
        # A word is plain if its letters and its marks together make it up.
        plain = pc.equal(pc.add(pc.binary_length(stems), pc.binary_length(marks)), pc.binary_length(words))
        plain = plain.to_numpy(zero_copy_only=False)
        stem_ids = self.run_ids(pc.utf8_lower(stems))
        mark_ids = self.run_ids(pc.if_else(plain, marks, ""))
        plain &= stem_ids != np.array(None)
        out = np.empty(len(words), object)
        out[plain] = stem_ids[plain] + mark_ids[plain]
        rest = np.flatnonzero(~plain)
        codes = self.tokenizer.encode_batch_fast(words.take(rest).to_pylist(), add_special_tokens=False)
        for i, code in zip(rest, codes, strict=True):
            out[i] = array("I", code.ids).tobytes()
        return list(out)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the offsets of each text in them."""
        words = split_words(texts)
        codes = self.word_ids(words.vocabulary)
        lengths = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        flat = np.frombuffer(b"".join(codes), np.uint32)
        taken = lengths[words.ids]
        ends = np.concatenate([[0], np.cumsum(taken)])
        return flat[ranges((np.cumsum(lengths) - lengths)[words.ids], taken)], ends[words.rows]


class LevelPacker:
    """Online sum-of-squares packing into sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)  # open sequences by fill; level 0 and capacity stay 0
        self.open: dict[int, list[list[Piece]]] = {}

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place one piece shorter than the capacity; the sequence, if it is full now."""
        length = piece[2]
        last = self.capacity - length
        # Moving a sequence from level h to h + length changes the sum of squares by
        # 2 * (levels[h + length] - levels[h] + 1); a new one starts from level 0, a full one leaves.
        rise = 2 * (self.levels[length:] - self.levels[: last + 1]) + 2
        rise[0] = 2 * self.levels[length] + 1
        rise[last] = 1 - 2 * self.levels[last]
        rise[1:][self.levels[1 : last + 1] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(rise))
        sequence = []
        if level:
            sequence = self.open[level].pop()
            self.levels[level] -= 1
        sequence.append(piece)
        if level + length == self.capacity:
            return sequence
        self.levels[level + length] += 1
        self.open.setdefault(level + length, []).append(sequence)
        return None

    def drain(self) -> Iterator[list[Piece]]:
        """Fill the open sequences from each other; the last tokens go to powers of two."""
        left = [s for level in sorted(self.open, reverse=True) for s in self.open[level]]
        pieces = [p for s in left for p in s]
        remaining = sum(p[2] for p in pieces)
        at = 0
        while remaining:
            room = self.capacity if remaining >= self.capacity else 1 << (remaining.bit_length() - 1)
            remaining -= room
            sequence = []
            while room:
                document, start, length = pieces[at]
                taken = min(room, length)
                sequence.append((document, start, taken))
                room -= taken
                pieces[at] = (document, start + taken, length - taken)
                at += taken == length
            yield sequence
        self.levels[:] = 0
        self.open = {}


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut and place every document's tokens into sequences of at most ``capacity``.

    A document's tokens are those of its text followed by ``end_id``; a null or empty text
    has only the latter. Returns one row per piece: the id, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of little-endian 32-bit ids),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and the ids themselves in
    ``token_ids``. Rows with equal or null ids are packed as documents of their own. An
    empty table gives no rows. The result follows from how the input is partitioned, so
    a repeated task packs alike when its input is read from files.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    schema = (
        f"`{id_column}` {id_type}, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long, token_ids array<int>"
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = WordTokenizer(tokenizer_path), LevelPacker(capacity)
        sequence_id = TaskContext.get().partitionId() << 40
        # What open sequences refer to: document -> (id, token count, first token held, tokens held).
        held: dict[int, tuple] = {}
        documents_seen = 0

        def rows(done: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence_id
            columns: list[list] = [[] for _ in range(8)]
            for sequence in done:
                offset = 0
                for document, start, length in sequence:
                    name, total, first, tokens = held[document]
                    ids = tokens[start - first : start - first + length]
                    crc = zlib.crc32(ids.astype("<u4").tobytes())
                    row = (name, start, length, crc, total, sequence_id, offset, ids.astype(np.int32))
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += length
                    if start + length == total:
                        held.pop(document)
                sequence_id += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], out_type), *(pa.array(c, pa.int64()) for c in columns[1:7]), pa.array(columns[7], pa.list_(pa.int32()))],
                names=[id_column, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "token_ids"],
            )

        out_type = pa.int64()
        for part in text_slices(batches, text_column):
            out_type = part.column(id_column).type
            ids, offsets = tokenizer.encode(part.column(text_column))
            done, cut = [], []
            for row, name in enumerate(part.column(id_column).to_pylist()):
                own = np.append(ids[offsets[row] : offsets[row + 1]], np.uint32(end_id))
                document, documents_seen = documents_seen, documents_seen + 1
                whole = len(own) // capacity * capacity
                held[document] = (name, len(own), 0, own)
                cut.append((document, whole))
                done += [[(document, start, capacity)] for start in range(0, whole, capacity)]
                if whole < len(own) and (full := packer.add((document, whole, len(own) - whole))):
                    done.append(full)
            if done:
                yield rows(done)
            for document, whole in cut:  # full sequences are out: hold on to remainders only
                if document in held:
                    name, total, _, own = held[document]
                    held[document] = (name, total, whole, own[whole:].copy())
        last = list(packer.drain())
        if last:
            yield rows(last)

    return documents.select(id_column, text_column).mapInArrow(pack, schema)
