"""Encoding texts into as few pieces of a SentencePiece vocabulary as possible, and decoding.

Of all ways to cut a text into pieces, the one with the fewest tokens is taken; of those, the
one whose pieces the vocabulary ranks highest. That is a longest path over byte positions, a
product of matrices in the (max, +) algebra. A giant text is cut into chunks at fixed places.
A piece may cross a cut, so the state at a cut is the number of bytes the crossing piece takes
from the next chunk. Each chunk yields the matrix of best scores from every entry state to
every exit state, on its own; the matrices combine associatively into the states at all cuts;
then every chunk traces its own path back, again on its own. Chunks of one text therefore
spread over many tasks. Texts of at most one chunk are encoded where they are read.

No piece continues across the start of a run of spaces, so the distinct words of many texts
are solved once each, all at the same time: every step handles one position of all words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homelens.llm.words import ranges, text_slices
from homelens.session import materialize

CHUNK = 1 << 16
#: Chunks of giant texts that one task handles, once there are enough for all cores.
TASK_CHUNKS = 256
SPACE = "▁"
#: Words of more bytes are solved one by one.
LONG_WORD = 96
#: Words solved at the same time.
BLOCK_WORDS = 1 << 14
#: Ids decoded at the same time.
SLICE_IDS = 1 << 19
# A piece costs one token, then its rank, then a value of its end's place in the word. The last
# one settles ties alike wherever a text is cut. Lower sums are better, so scores are negative.
_TOKEN, _RANK = 1 << 42, 1 << 20
_NEVER = -(1 << 61)


def place_score(end: np.ndarray | int) -> np.ndarray | int:
    """A small score for ending a piece so many bytes after the start of its word."""
    mixed = (end & 0x7FFFFFFF) * 1103515245 & 0x7FFFFFFF
    mixed = (mixed ^ (mixed >> 13)) * 1540483477 & 0x7FFFFFFF
    return -((mixed ^ (mixed >> 15)) & (_RANK - 1))


def word_starts(data: np.ndarray) -> np.ndarray:
    """Places at which a run of spaces begins, the first byte left out."""
    return np.flatnonzero((data[1:] == 32) & (data[:-1] != 32)) + 1


class Pieces:
    """Pieces of a model file and the best paths over them."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(len(model))]
        raw = [b"" if special[i] else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(len(model))]
        if any(b" " in piece.lstrip(b" ") for piece in raw):
            raise ValueError("the vocabulary has pieces that join words")
        self.ids = {piece: i for i, piece in enumerate(raw) if piece}
        self.longest = max(map(len, self.ids))
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        order = sorted(self.ids.values(), key=lambda i: (-model.get_score(i), i))
        # A byte without a piece ranks behind all pieces.
        self.scores = np.full(len(model), -_TOKEN - len(order) * _RANK)
        self.scores[order] = -_TOKEN - np.arange(len(order)) * _RANK
        for value, i in enumerate(self.bytes):
            raw[i] = bytes([value])
        self.raw = pa.array(raw, pa.binary())
        self.widths = np.array([len(piece) for piece in raw])

    @cached_property
    def place(self) -> dict[bytes, int]:
        """Nodes of the prefix tree of all pieces: 0 is a dead end, 1 the root; those without children come last."""
        nodes = sorted({piece[:n] for piece in self.ids for n in range(len(piece) + 1)})
        inner = {piece[:-1] for piece in nodes if piece}
        nodes.sort(key=lambda prefix: (prefix not in inner, len(prefix)))
        return {prefix: i for i, prefix in enumerate(nodes, 1)}

    @cached_property
    def children(self) -> np.ndarray:
        """The node that each byte leads to from each node that has children."""
        children = np.zeros((1 + len({prefix[:-1] for prefix in self.place if prefix}), 256), np.int32)
        for prefix, node in self.place.items():
            if prefix:
                children[self.place[prefix[:-1]], prefix[-1]] = node
        return children

    @cached_property
    def piece(self) -> np.ndarray:
        """The piece that ends at each node, or -1."""
        return np.array([-1, *(self.ids.get(prefix, -1) for prefix in self.place)], np.int32)

    def matches(self, data: bytes, start: int) -> Iterator[tuple[int, int]]:
        """(end, id) of the tokens that can begin at a place."""
        yield start + 1, self.ids.get(data[start : start + 1], self.bytes[data[start]])
        for stop in range(start + 2, min(start + self.longest, len(data)) + 1):
            prefix = data[start:stop]
            if prefix not in self.place:
                return
            if prefix in self.ids:
                yield stop, self.ids[prefix]

    def best(self, data: bytes, offset: int = 0) -> list[int]:
        """Ids of the best path over a part of a word that begins ``offset`` bytes after the word's start."""
        reached = [0] + [_NEVER] * len(data)
        last = [(0, 0)] * (len(data) + 1)
        for i in range(len(data)):
            for stop, piece in self.matches(data, i):
                score = reached[i] + int(self.scores[piece]) + place_score(offset + stop)
                if score > reached[stop]:
                    reached[stop], last[stop] = score, (i, piece)
        out, stop = [], len(data)
        while stop:
            stop, piece = last[stop]
            out.append(int(piece))
        return out[::-1]

    def best_words(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best paths of many words, one after the other, and the number of each."""
        order = np.argsort(-sizes, kind="stable")
        first = int(np.searchsorted(-sizes[order], -LONG_WORD))
        steps = []
        for at in range(first, len(order), BLOCK_WORDS):
            block = order[at : at + BLOCK_WORDS]
            steps += [(k, block[rows], ids) for k, rows, ids in self._last_pieces(data, starts[block], sizes[block])]
        for w in order[:first].tolist():
            found = self.best(data[starts[w] : starts[w] + sizes[w]].tobytes())
            steps += [(k, np.array([w]), piece) for k, piece in enumerate(reversed(found), 1)]
        lengths = np.zeros(len(sizes), np.int64)
        for _, words, _ in steps:
            lengths[words] += 1
        ends = np.cumsum(lengths)
        flat = np.zeros(lengths.sum(), np.int32)
        for k, words, ids in steps:
            flat[ends[words] - k] = ids
        return flat, lengths

    def _last_pieces(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(k, words, ids): the k-th pieces from the end of the best paths. Words lie from long to short."""
        longest, count = int(sizes[0]), len(sizes)
        # At each place, the words that reach it come first.
        reach = np.searchsorted(-sizes, -np.arange(longest + 1), "left")
        text = np.zeros((longest, count), np.uint8)
        for i in range(longest):
            text[i, : reach[i]] = data[starts[: reach[i]] + i]
        best = np.full((longest + 1, count), _NEVER)
        best[0] = 0
        last = np.zeros((longest + 1, count), np.int32)
        for i in range(longest):
            rows = np.arange(reach[i])
            base = best[i, rows]
            node = self.children[1, text[i, rows]]
            piece = self.piece[node]
            piece = np.where(piece >= 0, piece, self.bytes[text[i, rows]])
            stop = i + 1
            while len(rows):
                found = piece >= 0
                at, ids = rows[found], piece[found]
                score = base[found] + self.scores[ids] + place_score(stop)
                better = score > best[stop, at]
                best[stop, at[better]] = score[better]
                last[stop, at[better]] = ids[better]
                if stop == longest:
                    break
                longer = (node > 0) & (node < len(self.children)) & (rows < reach[stop])
                rows, base, node = rows[longer], base[longer], node[longer]
                node = self.children[node, text[stop, rows]]
                piece = self.piece[node]
                stop += 1
        rows, stops, k = np.arange(count), sizes, 1
        while len(rows):
            ids = last[stops, rows]
            yield k, rows, ids
            stops = stops - self.widths[ids]
            rows, stops, k = rows[stops > 0], stops[stops > 0], k + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the offsets of each text in them."""
        binary = texts.cast(pa.large_binary())
        offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
        data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        starts = np.union1d(word_starts(data), offsets[:-1][np.diff(offsets) > 0])
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)]
        ).dictionary_encode()
        distinct = words.dictionary
        places = np.frombuffer(distinct.buffers()[1], np.int64)[distinct.offset : distinct.offset + len(distinct) + 1]
        flat, lengths = self.best_words(np.frombuffer(distinct.buffers()[2] or b"", np.uint8), places[:-1], np.diff(places))
        which = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[which])])
        return flat[ranges((np.cumsum(lengths) - lengths)[which], lengths[which])], ends[np.searchsorted(starts, offsets)]

    def _sweep(self, data: bytes, stop: int, entries: int, offset: int) -> np.ndarray:
        """Best scores from the first ``entries`` places to every place, by pieces that begin before ``stop``."""
        reached = np.full((len(data) + self.longest + 1, entries), _NEVER)
        states = np.arange(entries)
        reached[states, states] = 0
        for i in range(stop):
            for end, piece in self.matches(data, i):
                np.maximum(reached[end], reached[i] + self.scores[piece] + place_score(offset + end), out=reached[end])
        return np.maximum(reached, _NEVER)

    def transfer(self, data: bytes, size: int, offset: int) -> np.ndarray:
        """Best score from each entry to each exit state of a chunk of ``size`` bytes.

        ``data`` holds the chunk and the bytes after it that a piece may take; the chunk begins
        ``offset`` bytes after the start of a word. All paths meet at the start of every word,
        so only the parts before the first and after the last one need a look; what lies
        between adds the same to every path.
        """
        width = self.longest
        starts = word_starts(np.frombuffer(data, np.uint8))
        starts = starts[starts < size]
        if not len(starts):
            return self._sweep(data, size, width, offset)[size : size + width].T
        first, last = int(starts[0]), int(starts[-1])
        head = np.full(width, _NEVER)
        entries = min(width, first + 1)
        head[:entries] = self._sweep(data[:first], first, entries, offset)[first]
        tail = self._sweep(data[last:], size - last, 1, 0)[size - last : size - last + width, 0]
        return np.maximum(head[:, None] + tail[None, :], _NEVER)

    def trace(self, data: bytes, offset: int) -> np.ndarray:
        """Ids of the best path over a part of a text that begins ``offset`` bytes after the start of a word."""
        begun = b""
        if offset:
            starts = word_starts(np.frombuffer(data, np.uint8))
            end = int(starts[0]) if len(starts) else len(data)
            begun, data = data[:end], data[end:]
        return np.concatenate([np.array(self.best(begun, offset), np.int32), self.encode(pa.array([data], pa.large_binary()))[0]])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of id lists, without the space that encoding puts first."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        pieces = pa.ListArray.from_arrays(offsets, self.raw.take(ids.flatten()))
        joined = pc.binary_join(pieces, b"")
        return pc.utf8_slice_codeunits(joined.cast(pa.string()), 1)


@cache
def pieces_of(path: str) -> Pieces:
    """The vocabulary of a model file, read once per process."""
    return Pieces(path)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The (max, +) product: best scores over two neighbouring chunks, the best of all being 0."""
    product = (left[..., :, :, None] + right[..., None, :, :]).max(axis=-2)
    return np.maximum(product - product.max(axis=(-2, -1), keepdims=True), _NEVER)


def cut_states(matrices: np.ndarray) -> np.ndarray:
    """The state of the best path at every cut, first and last included, by a parallel scan."""
    prefixes, step = matrices.copy(), 1
    while step < len(prefixes):
        prefixes[step:] = combine(prefixes[:-step], prefixes[step:])
        step *= 2
    states = np.zeros(len(matrices) + 1, np.int64)
    for k in range(len(matrices) - 1, 0, -1):
        states[k] = np.argmax(prefixes[k - 1, 0] + matrices[k, :, states[k + 1]])
    return states


def id_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_IDS) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``limit`` ids; a longer list stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _lists(ids: np.ndarray, rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids, pa.int32()))


def _encode_long(texts: DataFrame, model_path: str, chunk: int) -> DataFrame:
    """(row, ids) of texts longer than a chunk, every chunk on its own."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = pieces_of(model_path).longest - 1
        for part in text_slices(batches):
            for row, text in zip(part["row"].to_pylist(), part["text"]):
                data = text.as_buffer().to_pybytes()
                cuts = np.arange(0, len(data), chunk)
                starts = np.append(0, word_starts(np.frombuffer(data, np.uint8)))
                yield pa.RecordBatch.from_pydict(
                    {
                        "row": np.full(len(cuts), row),
                        "chunk": np.arange(len(cuts)),
                        "begun": cuts - starts[np.searchsorted(starts, cuts, "right") - 1],
                        "size": np.minimum(chunk, len(data) - cuts),
                        "data": pa.array([data[c : c + chunk + reach] for c in cuts.tolist()], pa.binary()),
                    }
                )

    spark = texts.sparkSession
    total = texts.agg(F.sum(F.ceil(F.octet_length("text") / chunk))).first()[0] or 1
    tasks = max(min(total, spark.sparkContext.defaultParallelism), total // TASK_CHUNKS)
    chunks = materialize(texts.mapInArrow(cut, "row long, chunk long, begun long, size long, data binary").repartition(tasks, "row", "chunk"))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model_path)
        for part in batches:
            rows = zip(part["data"].to_pylist(), part["size"].to_pylist(), part["begun"].to_pylist(), strict=True)
            found = [pieces.transfer(*row).astype(np.int64).tobytes() for row in rows]
            yield pa.RecordBatch.from_arrays([part["row"], part["chunk"], pa.array(found, pa.binary())], names=["row", "chunk", "matrix"])

    def scan(group: pa.Table) -> pa.Table:
        group = group.sort_by("chunk")
        matrices = np.stack([np.frombuffer(m, np.int64) for m in group["matrix"].to_pylist()])
        width = int(matrices.shape[1] ** 0.5)
        states = cut_states(matrices.reshape(-1, width, width))
        return pa.table({"row": group["row"], "chunk": group["chunk"], "enter": states[:-1], "leave": states[1:]})

    def trace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model_path)
        for part in batches:
            rows = zip(*(part[c].to_pylist() for c in ("data", "begun", "size", "enter", "leave")), strict=True)
            ids = [pieces.trace(data[enter : size + leave], begun + enter) for data, begun, size, enter, leave in rows]
            yield pa.RecordBatch.from_arrays([part["row"], part["chunk"], pa.array(ids, pa.list_(pa.int32()))], names=["row", "chunk", "ids"])

    states = (
        chunks.mapInArrow(measure, "row long, chunk long, matrix binary")
        .groupBy("row")
        .applyInArrow(scan, "row long, chunk long, enter long, leave long")
    )
    return (
        chunks.join(states, ["row", "chunk"])
        .mapInArrow(trace, "row long, chunk long, ids array<int>")
        .groupBy("row")
        .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "ids"))), lambda c: c["ids"])).alias("ids"))
    )


def encode_documents(
    documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text", chunk: int = CHUNK
) -> DataFrame:
    """The id and ``token_ids`` of every text, in as few tokens as the vocabulary allows.

    A space is put before each text that is not empty, as the vocabulary expects; characters
    without a piece become their bytes. Null and empty texts have no ids. A text gets the same
    ids whatever its length and the ``chunk`` (in bytes) are. Rows with equal ids stay apart.
    An empty table gives no rows.
    """
    if chunk < pieces_of(model_path).longest:
        raise ValueError("a chunk must be at least as long as the longest piece")
    text = F.concat(F.lit(" "), F.col(text_column))
    is_long = F.coalesce(F.octet_length(text_column) >= chunk, F.lit(False))
    short = documents.filter(~is_long).select(
        F.col(id_column).alias("name"), F.when(F.length(text_column) > 0, text).otherwise("").alias("text")
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model_path)
        for part in text_slices(batches):
            ids, rows = pieces.encode(part["text"])
            yield pa.RecordBatch.from_arrays([part["name"], _lists(ids, rows)], names=["name", "token_ids"])

    kind = documents.schema[id_column].dataType.simpleString()
    done = short.mapInArrow(encode, f"name {kind}, token_ids array<int>")
    long = materialize(
        documents.filter(is_long).select(F.col(id_column).alias("name"), text.alias("text"), F.monotonically_increasing_id().alias("row"))
    )
    traced = long.select("row", "name").join(_encode_long(long, model_path, chunk), "row").select("name", F.col("ids").alias("token_ids"))
    return done.union(traced).withColumnRenamed("name", id_column)


def decode_documents(encoded: DataFrame, model_path: str, ids_column: str = "token_ids", text_column: str = "text") -> DataFrame:
    """All columns with the text of each id list in ``text_column``; null lists give empty texts."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model_path)
        for part in id_slices(batches, ids_column):
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pieces.decode(pc.fill_null(part[ids_column], []))], names=[*part.schema.names, text_column]
            )

    encoded = encoded.drop(text_column)
    return encoded.mapInArrow(decode, T.StructType([*encoded.schema, T.StructField(text_column, T.StringType())]))
