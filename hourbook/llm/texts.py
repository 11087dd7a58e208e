"""Text batches stored as flat byte buffers, with zero-copy conversion to and from Arrow."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourbook.llm.arrays import lengths_to_offsets, run_offsets


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text ``i`` is ``data[offsets[i] : offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def column(self, kind: pa.DataType) -> pa.Array:
        """Return the texts as an Arrow array of type ``pa.string()`` or ``pa.binary()``."""
        offsets = pa.array(self.offsets, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            kind, len(self), [None, offsets, pa.py_buffer(self.data)]
        )

    def without(
        self, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Texts":
        """Remove sorted, disjoint byte ranges, each within the text given by ``text_indices``."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_lengths = np.bincount(text_indices, ends - starts, len(self)).astype(
            np.int64
        )
        return Texts(
            self.data[keep_mask], lengths_to_offsets(self.lengths - removed_lengths)
        )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has under ``target_bytes`` of ``text``, not counting its last row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(run_offsets(byte_offsets // target_bytes)):
            yield batch.slice(start, end - start)
