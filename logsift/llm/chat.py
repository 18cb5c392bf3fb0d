"""Chat conversations as training text, with the spans that a model should learn."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, NAMED, END = b"<|im_start|>", b"\n", b"<|im_end|>\n"
LEARNED = "assistant"
#: What may mark turns in this or other templates; inside texts each gets one more backslash after its first character.
_CONTROL = r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|/?s>|/?INST\])"
_ESCAPED = re.compile(rb"([<\[])\\(\\*)(\|im_start\|>|\|im_end\|>|/?s>|/?INST\])")
_WRITTEN = re.compile(rb"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
PART_BYTES = 1 << 25
_COPY_BYTES = 1 << 22


def escape(texts: pa.Array) -> pa.Array:
    """Texts in which no control string is left; null becomes empty."""
    return pc.replace_substring_regex(texts.cast(pa.large_string()).fill_null(""), _CONTROL, r"\1\\\2\3")


def unescape(text: bytes) -> bytes:
    return _ESCAPED.sub(rb"\1\2\3", text)


def _role_names(roles: pa.Array) -> pa.Array:
    """Roles fit for a header line: escaped, and without line breaks."""
    return escape(pc.replace_substring(pc.replace_substring(roles.cast(pa.large_string()).fill_null(""), "\\", "\\\\"), "\n", "\\n"))


def _role(name: bytes) -> bytes:
    return re.sub(rb"\\(.)", lambda m: b"\n" if m[1] == b"n" else m[1], unescape(name))


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = texts.buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]


def _copy(out: np.ndarray, starts: np.ndarray, texts: pa.Array) -> None:
    """Put each text at its place in `out`, many at a time by computed target indices."""
    data, offsets = _buffers(texts)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + _COPY_BYTES, "right")) - 1)
        piece = data[offsets[lo] : offsets[hi]]
        if hi == lo + 1:
            out[starts[lo] : starts[lo] + len(piece)] = piece
        else:
            shift = starts[lo:hi] - (offsets[lo:hi] - offsets[lo])
            out[np.arange(len(piece)) + np.repeat(shift, np.diff(offsets[lo : hi + 1]))] = piece
        lo = hi


def assemble(turns: pa.Table, first: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """One text for each run of turns that begins at `first`, in a single buffer that is allocated once.

    Also where, in bytes, each text's learned spans begin, and how long they are.
    """
    roles, texts = (turns[c].combine_chunks() for c in ("role", "text"))
    names, contents = _role_names(roles), escape(texts)
    name_sizes, sizes = (np.diff(_buffers(c)[1]) for c in (names, contents))
    ends = np.cumsum(len(TURN) + name_sizes + len(NAMED) + sizes + len(END))
    starts = np.concatenate([[0], ends])[:-1]
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    content_at = ends - len(END) - sizes
    for mark, at in ((TURN, starts), (NAMED, content_at - len(NAMED)), (END, ends - len(END))):
        out[at[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    _copy(out, starts + len(TURN), names)
    _copy(out, content_at, contents)

    bounds = np.append(starts[first], len(out))
    written = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out)])
    learned = np.flatnonzero(pc.equal(roles, LEARNED).fill_null(False).to_numpy(zero_copy_only=False))
    owner = np.searchsorted(first, learned, "right") - 1
    lists = np.searchsorted(learned, np.append(first, len(sizes))).astype(np.int32)
    spans = (content_at[learned] - bounds[owner], sizes[learned])
    return written, *(pa.ListArray.from_arrays(pa.array(lists), pa.array(x.astype(np.int32))) for x in spans)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Write each conversation as one training text.

    Returns `conversation`, part, formatted, loss_starts and loss_lengths. A turn is
    written as <|im_start|>role, a line break, its text, <|im_end|> and a line break.
    Control strings inside a text are escaped, so that no text can end its turn or
    begin another; `unescape` restores them. The loss spans, in bytes, cover the
    assistant's texts and nothing else.

    Turns are put in order by `turn`, null last, equal ones by role and text. Null roles and
    texts count as empty. A conversation of more than PART_BYTES is written in parts,
    one after the other, so that none has to fit in memory; others have part 0 only.
    """

    names = ["id", "part", "formatted", "loss_starts", "loss_lengths"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cut, part = None, None, 0  # rows of the last conversation; the one that was cut, and its next part
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
            first = _run_starts(table["id"])
            end = len(table) if table.slice(first[-1]).nbytes > PART_BYTES else first[-1]
            held, table, first = table.slice(end), table.slice(0, end), first[first < end]
            if end:
                parts = np.zeros(len(first), np.int32)
                parts[0] = part if cut == [table["id"][0].as_py()] else 0
                yield from pa.table([table["id"].take(pa.array(first)), pa.array(parts), *assemble(table, first)], names).to_batches()
                cut, part = (None, 0) if len(held) else ([table["id"][-1].as_py()], parts[-1] + 1)
        if held is not None and len(held):
            parts = pa.array([part if cut == [held["id"][0].as_py()] else 0], pa.int32())
            yield from pa.table([held["id"].slice(0, 1), parts, *assemble(held, np.array([0]))], names).to_batches()

    filled = (F.coalesce(c, F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text")))
    rows = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"), *filled)
    rows = rows.repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_last(), "role", "text").select("id", "role", "text")
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, part int, formatted string, loss_starts array<int>, loss_lengths array<int>"
    return rows.mapInArrow(write, schema).withColumnRenamed("id", conversation)


def _run_starts(ids: pa.ChunkedArray) -> np.ndarray:
    codes = ids.combine_chunks().dictionary_encode("encode").indices.to_numpy()
    return np.concatenate([[0], np.flatnonzero(codes[1:] != codes[:-1]) + 1])[: max(len(codes), 0)]


def read_turns(formatted: bytes) -> Iterator[tuple[bytes, bytes]]:
    """The roles and texts that a formatted text was made of."""
    for name, text in _WRITTEN.findall(formatted):
        yield _role(name), unescape(text)


class _Digest:
    """Running counts and checksums of one conversation."""

    def __init__(self) -> None:
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, starts: list[int], lengths: list[int]) -> None:
        data = formatted.encode()
        self.formatted_chars += len(formatted)
        for role, text in read_turns(data):
            self.n_turns += 1
            self.turns.update(role + b"\n" + text + b"\n")
        for start, length in zip(starts, lengths, strict=True):
            text = unescape(data[start : start + length])
            self.loss_chars += len(text.decode())
            self.learned.update(text)

    def row(self) -> tuple[int, str, int, str, int]:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.formatted_chars


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and read them back, to compare with what went in.

    For each conversation: n_turns; turns_sha256 of each role, a line break, the text
    and a line break; loss_chars and loss_sha256 of all text in the loss spans,
    unescaped; and formatted_chars.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(found: list[tuple]) -> pa.RecordBatch:
            ids, *columns = zip(*found, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, columns, kinds)], names)

        now, state = None, None
        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[1] == 0:  # the parts of a conversation follow each other
                    if state:
                        found.append((now, *state.row()))
                    now, state = row[0], _Digest()
                state.add(*row[2:])
            if found:
                yield done(found)
        if state:
            yield done([(now, *state.row())])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_conversations(turns).mapInArrow(digest, schema)
