"""Pack tokenised documents into as few fixed-length sequences as possible.

Bin completion: the largest document left opens a sequence, which is completed
by a filling of further documents that no other filling dominates; a
depth-first search over the fillings is pruned where the room wasted so far
exceeds what a better packing could waste.  Best-fit packing is the first
incumbent, so a search that runs out of steps still has a good answer.

Documents are dealt into groups of bounded size by a hash, each packed in one
task; only lengths travel there, not tokens.
"""

from __future__ import annotations

import array
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.tables import read_table, saved

CAPACITY = 1024
#: Id that ends each document.
END_ID = 2
#: Documents in one packed group, on average.
GROUP_DOCUMENTS = 1 << 15

# How byte-level BPE vocabularies split a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CACHED_CHUNKS = 300_000


class _Chunks(dict):
    """Token ids, as little-endian bytes, of text chunks seen before; ``added`` finds
    the vocabulary's added tokens, whose ids are in ``added_ids``."""

    def __init__(self, encode, added_ids: dict[str, bytes]):
        super().__init__()
        self.encode, self.added_ids = encode, added_ids
        longest_first = sorted(filter(None, added_ids), key=len, reverse=True)
        self.added = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if longest_first else None

    def __missing__(self, chunk: str) -> bytes:
        ids = array.array("I", self.encode(chunk)).tobytes()
        if len(self) < _CACHED_CHUNKS and len(chunk) < 40:
            self[chunk] = ids
        return ids


@lru_cache(maxsize=2)
def _chunks(vocabulary: bytes) -> _Chunks:
    import tiktoken

    # The vocabulary file writes bytes as printable characters: those that are
    # printable stand for themselves, the others for 256 and up, in order.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    model = json.loads(vocabulary)
    special = {x["content"]: np.array([x["id"]], dtype="<u4").tobytes() for x in model.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in word): k for word, k in model["model"]["vocab"].items() if word not in special}
    return _Chunks(tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary, special)


def token_ids(text: str, vocabulary: bytes) -> bytes:
    """Ids of a text as little-endian unsigned 32-bit numbers.

    Added tokens of the vocabulary, such as ``<|endoftext|>``, have one id each, and
    what stands between them is a text of its own.  No other token reaches over a space that stands between two other characters, so
    a text is encoded in chunks cut there, most of which have been seen before.
    """
    known = _chunks(vocabulary)
    if known.added and known.added.search(text):
        # Every second part is an added token.
        parts = known.added.split(text)
        return b"".join(known.added_ids[x] if k % 2 else token_ids(x, vocabulary) for k, x in enumerate(parts) if x)
    if text[:1].isspace() or text[-1:].isspace() or re.search(r"\s\s", text):
        parts = re.split(r"(?<=\S)(?= \S)", text)
    else:
        parts = text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]
    return b"".join(map(known.__getitem__, parts))


def id_bytes(tokenizer_file: str, end_id: int = END_ID) -> int:
    """Bytes that hold any id of a vocabulary: 2 if all are below 65,536, else 4."""
    with open(tokenizer_file, "rb") as file:
        model = json.load(file)
    ids = [end_id, *model["model"]["vocab"].values(), *[x["id"] for x in model.get("added_tokens", [])]]
    return 2 if max(ids) < 1 << 16 else 4


def widened(ids: str, width: int) -> Column:
    """Token ids of ``width`` bytes as little-endian unsigned 32-bit numbers."""

    def widen(column: pa.Array) -> pa.Array:
        _, ends, data = column.buffers()
        bounds = np.frombuffer(ends, np.int32, len(column) + 1, column.offset * 4)
        data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
        wide = data.view("<u2").astype("<u4")
        bounds = ((bounds - bounds[0]) * 2).astype(np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(bounds), pa.py_buffer(wide)])

    return F.col(ids) if width == 4 else F.arrow_udf(widen, "binary")(ids)


def tokenised(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID, width: int = 4) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each of ``docs(doc_id, text)``.

    Each document is its token ids and ``end_id``.  One row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian unsigned numbers of ``width`` bytes).  Only a
    longer document is cut: its first piece holds what full pieces leave over.
    A null text counts as empty and is one piece with the end id alone.
    """
    with open(tokenizer_file, "rb") as file:
        vocabulary = file.read()
    last = array.array("I", [end_id]).tobytes()

    def pieces(text: pa.Array) -> pa.Array:
        starts, ids, ends = [], [], [0]
        for value in text:
            whole = token_ids(value.as_py() or "", vocabulary) + last
            cuts = [0, *range(len(whole) // 4 % capacity or capacity, len(whole) // 4 + 1, capacity)]
            starts += cuts[:-1]
            whole = whole if width == 4 else np.frombuffer(whole, "<u4").astype("<u2").tobytes()
            ids += [whole[width * a : width * b] for a, b in zip(cuts, cuts[1:])]
            ends.append(len(ids))
        parts = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["start", "ids"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts)

    cut = F.arrow_udf(pieces, "array<struct<start:long,ids:binary>>")
    found = docs.select("doc_id", F.posexplode(cut("text")).alias("piece", "part"))
    return found.select("doc_id", "piece", "part.start", (F.octet_length("part.ids") / width).cast("long").alias("length"), "part.ids")


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences of lengths: each length, largest first, goes where it leaves the
    least room."""
    by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    open_ = np.zeros(capacity + 1, dtype=bool)
    out = []
    for length in np.sort(lengths)[::-1].tolist():
        at = int(np.argmax(open_[length:])) + length
        if open_[at]:
            sequence = by_room[at].pop()
            open_[at] = bool(by_room[at])
        else:
            at, sequence = capacity, []
            out.append(sequence)
        sequence.append(length)
        by_room[at - length].append(sequence)
        open_[at - length] = True
    return out


@lru_cache(maxsize=64)
def _sums(lengths: int, room: int) -> int:
    """Bit set of what ``lengths``, a bit set too, can add up to, each used at will."""
    sums, rest = 1, lengths
    while rest:
        shift = (rest & -rest).bit_length() - 1
        rest &= rest - 1
        while shift <= room:
            sums |= sums << shift & (2 << room) - 1
            shift *= 2
    return sums


def fillings(left: np.ndarray, room: int, most_waste: int) -> Iterator[tuple[int, ...] | None]:
    """Undominated fillings of ``room`` by any number of the lengths ``left`` (counts
    by length), least waste first, found as they are asked for.

    A filling dominates another when its lengths can take the other's places,
    together or one by one: so one length that fills the room dominates all.
    None stands for a partial filling given up, so that a caller can bound the work.
    """
    have = np.flatnonzero(left[: room + 1])
    if not len(have):
        if room <= most_waste:
            yield ()
        return
    if have[-1] == room:
        yield (room,)
        return
    count = dict(zip(have.tolist(), left[have].tolist()))
    larger = have[2 * have >= room]
    for x in larger[left[room - larger] > (2 * larger == room)][::-1].tolist():
        yield x, room - x
    lengths = sum(1 << x for x in count)
    sums = _sums(lengths, room)
    totals = sums
    while totals:
        total = totals.bit_length() - 1
        totals ^= 1 << total
        waste = room - total
        # What fits into the waste must all be in the filling already.
        if waste > most_waste or waste >= have[0] and sum(x * n for x, n in count.items() if x <= waste) > total:
            return
        # Lengths chosen, room for more, the longest allowed next, sums of the chosen, lengths not used up.
        open_ = [((), total, room, 1, lengths)]
        while open_:
            chosen, rest, longest, made, free = open_.pop()
            if not rest:
                yield chosen if not free & (2 << waste) - 1 and (waste or len(chosen) > 2) else None
                continue
            fits = free >> rest & (2 << waste) - 1
            usable = free & (2 << min(longest, rest)) - 1
            if fits > 1 or fits and rest > longest or not usable:
                yield None
                continue
            x = usable.bit_length() - 1
            if not fits:
                open_.append((chosen, rest, x - 1, made, free))
            if not sums >> (rest - x) & 1:
                continue
            if chosen.count(x) + 1 == count[x]:
                free ^= 1 << x
            # Could a length left over take the place of this one, alone or with others chosen?
            places, width = made << x, 1
            while width <= waste:
                places |= places << min(width, waste + 1 - width)
                width *= 2
            if places & free & ~(1 << x):
                yield None
            else:
                open_.append(((*chosen, x), rest - x, x, made | made << x, free))


def _search(lengths: np.ndarray, capacity: int, most: int, steps: int) -> tuple[list[list[int]] | None, int]:
    """A packing into at most ``most`` sequences, if ``steps`` fillings show one, and
    how many were tried."""
    spare = most * capacity - int(lengths.sum())
    left = np.bincount(lengths, minlength=capacity + 1)
    items, path, tried = len(lengths), [], 0
    while items:
        # The largest length left opens a sequence.
        largest = int(np.flatnonzero(left)[-1])
        left[largest] -= 1
        items -= 1
        path.append([largest, fillings(left, capacity - largest, spare), None])
        while True:
            largest, choices, chosen = path[-1]
            if chosen is not None:
                np.add.at(left, list(chosen), 1)
                items += len(chosen)
                spare += capacity - largest - sum(chosen)
                path[-1][2] = None
            for chosen in choices:
                tried += 1
                if chosen is not None or tried >= steps:
                    break
            else:
                chosen = None
            if tried >= steps:
                return None, tried
            if chosen is not None:
                break
            left[largest] += 1
            items += 1
            path.pop()
            if not path:
                return None, tried
        path[-1][2] = chosen
        np.subtract.at(left, list(chosen), 1)
        items -= len(chosen)
        spare -= capacity - largest - sum(chosen)
    return [[x, *chosen] for x, _, chosen in path], tried


def complete(lengths: np.ndarray, capacity: int, steps: int | None = None) -> list[list[int]]:
    """Pack lengths of at most ``capacity`` into few sequences by bin completion.

    The fewest sequences that could do are tried first, then numbers between those
    and the best packing so far.  ``steps`` bounds the fillings tried (by default two
    for each length, and a thousand): when it runs out, the best packing stands.
    """
    best = best_fit(lengths, capacity)
    steps = 2 * len(lengths) + 1000 if steps is None else steps
    least = most = -(-int(lengths.sum()) // capacity)
    while least < len(best) and steps > 0:
        # Enough to fill every sequence once, and a share of the rest for other ways.
        tries = min(steps, most + 1 + steps // 4)
        found, used = _search(lengths, capacity, most, tries)
        steps -= used
        if found is None:
            least = most + 1
        else:
            best = found
        most = (least + len(best)) // 2
    return best


def packed(pieces: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """Place ``pieces(doc_id, piece, length, ...)`` into sequences of at most
    ``capacity`` tokens.

    Returns the columns of ``pieces`` with ``sequence_id`` and ``offset``, the
    piece's place in its sequence; sequences have no gaps.  Each of ``groups``
    groups is packed on its own, so more groups mean more tasks and a little
    more waste.  Repeated rows are packed as often as they occur.
    """
    names = pieces.columns

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy().astype(np.int64)
        order = np.argsort(lengths, kind="stable")
        first = np.searchsorted(lengths[order], np.arange(capacity + 2))
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        full = lengths == capacity
        sequence[full] = np.arange(full.sum())
        group = table["_group"][0].as_py()
        for k, lengths_in in enumerate(complete(lengths[~full], capacity), int(full.sum())):
            at = 0
            for length in lengths_in:
                row = order[first[length]]
                first[length] += 1
                sequence[row], offset[row] = k, at
                at += length
        out = table.select(names)
        return out.append_column("sequence_id", pa.array(sequence * groups + group)).append_column("offset", pa.array(offset))

    spread = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return spread.groupBy("_group").applyInArrow(pack, f"{kinds}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Training sequences of ``docs(doc_id, text)``: the pieces of ``tokenised`` with
    their token ids, each with its ``sequence_id`` and ``offset`` there."""
    groups = max(1, round(docs.count() / GROUP_DOCUMENTS))
    # The ids are saved once and shuffled once, at the width that the vocabulary needs.
    width = id_bytes(tokenizer_file)
    pieces = tokenised(docs, tokenizer_file, capacity, width=width).withColumn("piece", F.col("piece").cast("int"))
    # Documents can occur repeatedly, so each row gets a number, which stays as it is once saved.
    pieces = saved(pieces.withColumn("row", F.monotonically_increasing_id()), "packing-pieces")
    places = packed(pieces.select("row", "doc_id", "piece", "length"), groups, capacity).select("row", "sequence_id", "offset")
    return pieces.join(places.hint("merge"), "row").drop("row").withColumn("ids", widened("ids", width))


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens: where each piece
    goes, with a checksum of its token ids."""
    pieces = packed_documents(read_table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
