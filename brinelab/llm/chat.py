"""Chat formatting: encode conversations as token ids with a loss mask, and decode them again.

Roles and texts are encoded separately and the reserved marker ids are inserted between them, so no text can produce a
marker and no token crosses a loss mask boundary. Control strings inside texts are also escaped, which keeps the
rendered text unambiguous for any tool that re-tokenizes it.
"""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from brinelab.cluster import broadcast_model
from brinelab.llm.batches import list_sizes, counts_to_offsets, sliced_udf, text_sizes
from brinelab.llm.bpe import BytePairCodec
from brinelab.llm.frames import with_derived_columns
from brinelab.llm.pieces import chunk_groups

FORMATTED_SCHEMA = "token_ids array<int>, loss_mask array<boolean>, formatted string"
DECODED_SCHEMA = "turns array<struct<role: string, text: string>>, loss_text string"
PIECE_BYTES = 4 << 20
# Per-turn overhead added to the role and text sizes, to limit the number of empty turns in a chunk.
TURN_BYTES = 64


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template that renders each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    The three markers take the first ids after the vocabulary. The loss mask covers the texts of ``loss_roles``, plus
    their ``turn_end`` if ``loss_on_end`` is set. ``other_controls`` lists markers from other templates to escape too.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    other_controls: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False

    def __post_init__(self):
        reserved = {"\\", *(control[:1] for control in self._controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or reserved & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and no opening character inside."
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The markers in token id order."""
        return self.turn_start, self.text_start, self.turn_end

    @property
    def _controls(self) -> tuple[str, ...]:
        return *self.markers, *self.other_controls

    @cached_property
    def _opener(self) -> str:
        """A regex matching the first character of a control string that has been escaped zero or more times."""
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
            for control in self._controls
        )

    def escape(self, text: str) -> str:
        """Insert a backslash after the first character of each control string, even if it is already escaped."""
        return re.sub(f"({self._opener})", r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return re.sub(rf"({self._opener})\\", r"\1", text)


def _encode_conversations(
    conversations: pa.ListArray, codec: BytePairCodec, template: ChatTemplate
) -> pa.StructArray:
    turns = conversations.flatten()
    roles, texts = (
        [template.escape(value) for value in turns.field(name).to_pylist()]
        for name in ("role", "text")
    )
    segments = codec.encode(
        [segment for turn in zip(roles, texts) for segment in turn], special=False
    )
    # Row t of marker_pos holds turn t's three marker positions, computed as prefix sums of marker and segment lengths.
    segment_lengths = np.insert(list_sizes(segments).reshape(-1, 2), 0, 0, axis=1)
    marker_pos = np.cumsum(segment_lengths + 1).reshape(-1, 3) - 1
    ids, mask_deltas = np.zeros((2, marker_pos[-1, -1] + 2), np.int32)
    ids[marker_pos] = codec.size + np.arange(3)
    ids[np.flatnonzero(ids[:-1] == 0)] = segments.flatten().to_numpy()
    loss_marker_pos = marker_pos[
        pc.is_in(
            turns.field("role"), pa.array(template.loss_roles, pa.string())
        ).to_numpy(False)
    ]
    mask_deltas[loss_marker_pos[:, 1] + 1] += 1
    mask_deltas[loss_marker_pos[:, 2] + template.loss_on_end] -= 1

    turn_offsets = counts_to_offsets(list_sizes(conversations)).astype(np.int32)
    token_offsets = np.concatenate([[0], marker_pos[:, 2] + 1])[turn_offsets].astype(
        np.int32
    )
    turn_start, text_start, turn_end = template.markers
    rendered = [
        f"{turn_start}{role}{text_start}{text}{turn_end}"
        for role, text in zip(roles, texts)
    ]
    columns = {
        "token_ids": pa.ListArray.from_arrays(token_offsets, ids[:-1]),
        "loss_mask": pa.ListArray.from_arrays(
            token_offsets, np.cumsum(mask_deltas[:-1]) > 0
        ),
        "formatted": pc.binary_join(
            pa.ListArray.from_arrays(turn_offsets, rendered), ""
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _flatten_masks(masks: pa.ListArray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the masks, truncating each one or padding it with false to match ``sizes``."""
    if (list_sizes(masks) != sizes).any():
        resized = [
            [*(mask or ()), *[False] * size][:size]
            for mask, size in zip(masks.to_pylist(), sizes)
        ]
        masks = pa.array(resized, masks.type)
    return masks.flatten().fill_null(False).to_numpy(False)


def _decode_examples(
    examples: pa.StructArray, codec: BytePairCodec, template: ChatTemplate
) -> pa.StructArray:
    ids = examples.field("token_ids").flatten().fill_null(-1).to_numpy()
    token_offsets = counts_to_offsets(list_sizes(examples.field("token_ids")))

    def decode_spans(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        segments = pa.array(
            [ids[start:end] for start, end in zip(starts, ends, strict=True)],
            pa.list_(pa.int32()),
        )
        return pa.array(
            [template.unescape(text) for text in codec.decode(segments).to_pylist()],
            pa.string(),
        )

    def group_by_example(starts: np.ndarray, values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, token_offsets).astype(np.int32), values
        )

    turn_starts, text_starts, turn_ends = (
        np.flatnonzero(ids == codec.size + marker) for marker in range(3)
    )
    turn_fields = decode_spans(turn_starts + 1, text_starts), decode_spans(
        text_starts + 1, turn_ends
    )
    turns = group_by_example(
        turn_starts, pa.StructArray.from_arrays(turn_fields, ["role", "text"])
    )
    loss_mask = _flatten_masks(examples.field("loss_mask"), np.diff(token_offsets)) & (
        ids < codec.size
    )
    loss_starts, loss_ends = (
        np.flatnonzero(np.diff(loss_mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    loss_text = pc.binary_join(
        group_by_example(loss_starts, decode_spans(loss_starts, loss_ends)), ""
    )
    return pa.StructArray.from_arrays([turns, loss_text], ["turns", "loss_text"])


def _broadcast_lossless_codec(df: DataFrame, tokenizer_path: str) -> Broadcast:
    codec = BytePairCodec(tokenizer_path)
    if not codec.lossless:
        raise ValueError(
            f"{tokenizer_path} changes the text that it encodes, so conversations couldn't be read back"
        )
    return broadcast_model(df.sparkSession, codec)


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Build one training example per ``conv_id``, with ``token_ids``, ``loss_mask`` and the ``formatted`` text.

    A conversation of up to ``piece_bytes`` produces one row with ``whole`` set. Longer ones are split at turn
    boundaries into chunks of about that size, which separate tasks encode. Concatenating the chunks in ``piece``
    order reproduces the unsplit example exactly.

    Rows are sorted by ``turn`` (nulls last), with ties broken by ``role`` and ``text``. A null role or text is treated
    as empty, duplicate rows are separate turns, and nothing is truncated. Rows with a null ``conv_id`` are dropped.
    Other columns are ignored.
    """
    codec = _broadcast_lossless_codec(turns, tokenizer_path)

    def estimate_sizes(conversations: pa.ListArray) -> np.ndarray:
        offsets = counts_to_offsets(
            text_sizes(conversations.flatten().field("text")) + len(template.markers)
        )
        return np.diff(offsets[counts_to_offsets(list_sizes(conversations))])

    encode_udf = sliced_udf(
        lambda batch: _encode_conversations(batch, codec.value, template),
        FORMATTED_SCHEMA,
        estimate_sizes,
    )
    turn_expr = "struct(turn IS NULL AS unnumbered, turn, nvl(role, '') AS role, nvl(text, '') AS text) AS item"
    turn_size = expr(
        f"{TURN_BYTES}L + octet_length(item.role) + octet_length(item.text)"
    )
    sized_turns = (
        turns.filter("conv_id IS NOT NULL")
        .selectExpr("conv_id", turn_expr)
        .withColumn("size", turn_size)
    )
    chunks = chunk_groups(sized_turns, "conv_id", piece_bytes)
    return chunks.withColumn("example", encode_udf("items")).select(
        "conv_id", "piece", "whole", "example.*"
    )


def decode_conversations(
    examples: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``turns`` decoded from ``token_ids`` and the ``loss_text`` selected by ``loss_mask``, both unescaped.

    The examples must come from ``format_conversations`` with the same tokenizer and template. Null or empty
    ``token_ids`` yield no turns and an empty ``loss_text``, and null ids are skipped. Null or missing mask values are
    treated as false. Each row is decoded in full, independently of duplicates and other columns.
    """
    codec = _broadcast_lossless_codec(examples, tokenizer_path)
    decode_udf = sliced_udf(
        lambda batch: _decode_examples(batch, codec.value, template),
        DECODED_SCHEMA,
        lambda batch: list_sizes(batch.field("token_ids")),
    )
    return with_derived_columns(
        examples,
        decode_udf(struct("token_ids", "loss_mask")),
        lambda decoded: {"turns": decoded["turns"], "loss_text": decoded["loss_text"]},
    )
