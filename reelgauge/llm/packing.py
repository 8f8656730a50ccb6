"""Pack tokenised documents into fixed-length training sequences in a single pass.

Each task packs its documents in input order using the sum-of-squares rule of Csirik et al.,
"On the sum-of-squares algorithm for bin packing" (JACM 2006). No shuffle is required.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelgauge.llm.batches import slice_batches
from reelgauge.llm.text import text_or_empty
from reelgauge.llm.tokens import ID_TYPE, Encoder
from reelgauge.session import Batches
from reelgauge.sources.scratch import resolve_output_path
from reelgauge.sources.tables import write_table

_SCHEMA = """sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<
    doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""
_SEQUENCES_PER_BATCH = 512
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length, special token ids and settings for flushing partially filled windows."""

    window: int = 2048
    end_id: int = 1
    pad_id: int = 0
    # A task flushes its open windows at this count, to bound memory use, and when it finishes.
    max_open: int = 4096
    # When flushing, documents may be split to fill gaps of at least this many tokens.
    min_gap: int = 64


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, size: int) -> tuple["Piece", "Piece"]:
        """Split into the first `size` token ids and the remainder."""
        remainder = self._replace(start=self.start + size, ids=self.ids[size:])
        return self._replace(ids=self.ids[:size]), remainder


class Packer:
    """Online bin packer that keeps the open window counts per fill level small and balanced."""

    def __init__(self, settings: PackingSettings):
        self._settings = settings
        # Number of open windows at each fill level, excluding empty and full windows.
        self.levels = np.zeros(settings.window + 1, np.int64)
        self._open: dict[int, deque[list[Piece]]] = defaultdict(deque)

    def best_level(self, size: int) -> int:
        """Return the fill level where adding `size` tokens minimises the sum of squared counts.

        Level 0 means a new window. Ties go to the highest fill level.
        """
        source_counts = self.levels[:-size]
        target_counts = self.levels[size:]
        removal_cost = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        insertion_cost = 1 + 2 * target_counts
        removal_cost[0] = insertion_cost[-1] = 0
        return (
            len(source_counts)
            - 1
            - int(np.argmin((removal_cost + insertion_cost)[::-1]))
        )

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a document and yield completed windows. Long documents fill whole windows first."""
        while len(piece.ids) > self._settings.window:
            full_piece, piece = piece.split(self._settings.window)
            yield [full_piece]
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            self.levels[level] -= 1
            window = self._open[level].popleft()
        window.append(piece._replace(ids=piece.ids.copy()))
        level += len(piece.ids)
        if level == self._settings.window:
            yield window
            return
        self.levels[level] += 1
        self._open[level].append(window)
        if self.levels.sum() >= self._settings.max_open:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """Flush all open windows, filling large gaps in the fullest ones from the emptiest."""
        windows = deque(
            window for level in sorted(self._open) for window in self._open.pop(level)
        )
        self.levels[:] = 0
        while windows:
            window = windows.pop()
            gap = self._settings.window - sum(len(piece.ids) for piece in window)
            while windows and gap >= max(self._settings.min_gap, 1):
                moved, remainder = windows[0].pop().split(gap)
                window.append(moved)
                gap -= len(moved.ids)
                if len(remainder.ids):
                    windows[0].append(remainder)
                elif not windows[0]:
                    windows.popleft()
            yield window


def _pack_windows(
    encoder: Encoder, settings: PackingSettings, batches: Batches
) -> Iterator[list[Piece]]:
    packer = Packer(settings)
    end_token = np.array([settings.end_id], ID_TYPE)
    for batch in slice_batches(batches, size=4 * 2**20):
        ids, offsets = encoder.encode(batch["text"])
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:])
        ):
            yield from packer.add(
                Piece(
                    doc_id,
                    len(token_ids) + 1,
                    0,
                    np.concatenate([token_ids, end_token]),
                )
            )
    yield from packer.close()


def _window_to_row(
    settings: PackingSettings, sequence_id: int, window: list[Piece]
) -> dict:
    ids = np.full(settings.window, settings.pad_id, ID_TYPE)
    pieces = []
    n_tokens = 0
    for piece in window:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        ids[n_tokens : n_tokens + len(piece.ids)] = piece.ids
        n_tokens += len(piece.ids)
    id_bytes = (ids[:n_tokens] if n_tokens.bit_count() == 1 else ids).tobytes()
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "ids": id_bytes,
        "pieces": pieces,
    }


def _pack_batches(
    tokenizer: str, settings: PackingSettings, schema: pa.Schema, batches: Batches
) -> Batches:
    sequence_ids = count(TaskContext.get().partitionId() << _SEQUENCE_BITS)
    rows = map(
        partial(_window_to_row, settings),
        sequence_ids,
        _pack_windows(Encoder(tokenizer), settings, batches),
    )
    for batch_rows in batched(rows, _SEQUENCES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch_rows), schema)


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    settings: PackingSettings = PackingSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Tokenise and pack all rows of `docs`, write the sequences, and return them.

    `tokenizer` is a definition as returned by `read_tokenizer`. Each document is encoded as its
    token ids followed by the end id, and every token appears in exactly one sequence. `ids` holds
    a sequence's `n_tokens` ids as little-endian 32-bit integers, padded to the window length unless
    `n_tokens` is a power of two. `pieces` maps document slices to their offsets in the sequence.
    Packing depends on input order, so the result is materialised before it is read.

    Null or empty text is encoded as just the end id, and long text spans several sequences. Rows
    with a null or duplicate `doc_id` are each packed, empty input produces empty output, and other
    columns are ignored.
    """
    schema = StructType.fromDDL(_SCHEMA)
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    pack_partition = partial(
        _pack_batches, tokenizer, settings, to_arrow_schema(schema)
    )
    path = resolve_output_path(docs.sparkSession, output_dir, "sequences")
    return write_table(texts.mapInArrow(pack_partition, schema), path)


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece of the packed sequences, with the CRC-32 of its token ids."""
    bytes_per_id = ID_TYPE.itemsize
    piece_bytes = col("ids").substr(
        col("offset") * bytes_per_id + 1, col("length") * bytes_per_id
    )
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(piece_bytes).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
