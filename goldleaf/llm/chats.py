"""Conversations as training text, with a mask of what the model learns to say.

Every turn becomes ``<|im_start|>role``, a line break, the text,
``<|im_end|>`` and a line break. The lengths of all pieces of a batch give
their places in one output buffer, and numpy copies each kind of piece there in
one step. Control strings inside texts get a backslash after their first
character, which reading takes out again.

Turns are ordered by ``turn``, then role and text. A null role or text is
empty. A conversation of more than ``part_bytes`` is written in several parts,
in order; no task holds more of it than that. Other input columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from goldleaf.llm.tables import text_bytes

OPEN, MIDDLE, CLOSE = b"<|im_start|>", b"\n", b"<|im_end|>\n"
#: Control strings of this and other common templates, from their first character on.
_CONTROL = r"(\|im_start\|>|\|im_end\|>|/?s>|/?INST\])"
_ESCAPE, _ESCAPED = r"([<\[])(\\*)" + _CONTROL, re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
PART_BYTES = 64 << 20


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _ESCAPE, r"\1\\\2\3")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _escaped_role(roles: pa.Array) -> pa.Array:
    """A role stands on one line."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def _role(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


def assemble(roles: pa.Array, texts: pa.Array, first: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The formatted conversations that begin at turns ``first``, and the byte ranges of their assistant texts."""
    learned = pc.equal(roles, "assistant").to_numpy(zero_copy_only=False)
    pieces = [OPEN, text_bytes(_escaped_role(roles)), MIDDLE, text_bytes(escape(texts)), CLOSE]
    lengths = np.column_stack([np.full(len(roles), len(p)) if isinstance(p, bytes) else np.diff(p[0]) for p in pieces])
    ends = np.cumsum(lengths).reshape(lengths.shape)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for piece, at in zip(pieces, starts.T, strict=True):
        if isinstance(piece, bytes):
            out[at[:, None] + np.arange(len(piece))] = np.frombuffer(piece, np.uint8)
        else:
            offsets, data = piece
            out[np.repeat(at - offsets[:-1], np.diff(offsets)) + np.arange(len(data))] = data
    bounds = np.append(starts[first, 0], len(out))
    texts = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out)])
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(roles))))[learned]
    spans = np.column_stack([starts[learned, 3], ends[learned, 3]]) - bounds[owner][:, None]
    lists = np.searchsorted(owner, np.arange(len(first) + 1)).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(spans[:, 0]), pa.array(spans[:, 1])], ["start", "end"])
    return texts.cast(pa.string()), pa.ListArray.from_arrays(lists, pairs)


def _conversations(batches: Iterable[pa.RecordBatch], part_bytes: int) -> Iterator[tuple[pa.Table, np.ndarray, int]]:
    """Whole conversations, the turns at which they begin, and the part number of the first of them.

    Only the last conversation of a batch can go on in the next one, so it is
    held back, and written in parts where it grows too long.
    """
    held, part = None, 0
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        first = _first_turns(held)
        if len(first) > 1:
            yield held.slice(0, first[-1]), first[:-1], part
            held, part = held.slice(first[-1]), 0
        if held.nbytes > part_bytes and held.num_rows > 1:
            yield held.slice(0, held.num_rows - 1), first[:1] * 0, part
            held, part = held.slice(held.num_rows - 1), part + 1
    if held is not None and held.num_rows:
        yield held, _first_turns(held), part


def _first_turns(turns: pa.Table) -> np.ndarray:
    codes = turns.column("conv_id").combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.flatnonzero(np.concatenate([codes[:1] == codes[:1], codes[1:] != codes[:-1]]))


def format_chats(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """(conv_id, part, text, loss) for rows of (conv_id, turn, role, text).

    ``loss`` holds the byte ranges of ``text`` that are assistant texts. The
    parts of a conversation follow each other in one partition.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first, part in _conversations(batches, part_bytes):
            roles, texts = (table.column(c).combine_chunks().fill_null("") for c in ("role", "text"))
            parts = np.zeros(len(first), np.int32)
            parts[0] = part
            ids = table.column("conv_id").combine_chunks().take(pa.array(first))
            yield pa.RecordBatch.from_arrays([ids, pa.array(parts), *assemble(roles, texts, first)], ["conv_id", "part", "text", "loss"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, f"conv_id {kind}, part int, text string, loss array<struct<start: bigint, end: bigint>>")


class _Digest:
    """Counts and digests of one conversation, part by part."""

    def __init__(self):
        self.turns, self.learned, self.n_turns, self.loss_chars, self.chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0

    def add(self, text: str, loss: list[dict]) -> None:
        self.chars += len(text)
        for role, content in _TURN.findall(text):
            self.n_turns += 1
            self.turns.update(f"{_role(role)}\n{unescape(content)}\n".encode())
        whole = text.encode()
        for span in loss:
            said = unescape(whole[span["start"] : span["end"]].decode())
            self.loss_chars += len(said)
            self.learned.update(said.encode())

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars


def read_chats(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text: turns and learned text, as counts and digests."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            rows = []
            for key, part, text, loss in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part == 0:
                    if current is not None:
                        rows.append((current[0], *current[1].row()))
                    current = key, _Digest()
                current[1].add(text, loss)
            yield _rows(rows)
        if current is not None:
            yield _rows([(current[0], *current[1].row())])

    schema = f"conv_id {kind.simpleString()}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    types = to_arrow_schema(StructType.fromDDL(schema))

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types, strict=True)], names)

    return formatted.select("conv_id", "part", "text", "loss").mapInArrow(run, schema)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and reads them back."""
    return read_chats(format_chats(turns))
