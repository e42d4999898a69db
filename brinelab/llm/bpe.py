"""Byte-pair encoding (BPE) and decoding of full texts, configured by a ``tokenizers`` JSON file.

Texts are normalised and pre-tokenized into words. Each distinct word in a batch slice gets a segment tree over the
merge ranks of its adjacent pairs, so even a very long word takes O(n log n) steps. Merges are vectorised across trees.
"""

import json
import os
import unicodedata
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from brinelab.cluster import broadcast_model
from brinelab.llm.batches import list_sizes, counts_to_offsets, sliced_udf, text_sizes

# Larger slices contain a higher share of duplicate words, which are only encoded once.
SLICE_BYTES = 4 << 20
GAP = -1
# Break-even point: one vectorised step costs about as much as one scalar merge in each of this many trees.
FEW_TREES = 16
# Default split pattern of the byte-level pre-tokenizer, used unless the tokenizer file defines its own.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Byte-level vocabularies map these bytes to the same code points, and the rest, in order, to code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(0x100)) - set(PRINTABLE_BYTES)), 0x100)
)
UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class MergeTable:
    """BPE merge rules, given as (left id, right id, merged id) triples in rank order."""

    def __init__(self, merge_rules: Sequence[tuple[int, int, int]]):
        left, right, self.merged = np.array(merge_rules, np.int64).reshape(-1, 3).T
        self.pairs = pd.Index(left << 32 | right)

    def apply(self, words: np.ndarray) -> np.ndarray:
        """Apply merges to each row, lowest rank and leftmost pair first, replacing the right symbol with ``GAP``.

        The row length must be a power of two, and each row must end in at least one ``GAP``. Leaf i of a row's segment
        tree holds rank * size + i for the pair starting at symbol i, and each internal node holds the minimum of its
        children. The root therefore identifies the next merge, which updates three leaves and their ancestors.
        """
        size, no_rank = words.shape[1], len(self.merged)
        symbols = np.append(words, GAP)
        next_pos = np.arange(1, words.size + 1)
        prev_pos = np.arange(-1, words.size)

        def compute_leaf_keys(positions: np.ndarray) -> np.ndarray:
            ranks = self.pairs.get_indexer(
                symbols[positions] << 32 | symbols[next_pos[positions]]
            )
            return np.where(ranks < 0, no_rank, ranks) * size + (positions & (size - 1))

        levels = [compute_leaf_keys(np.arange(words.size)).reshape(words.shape)]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, 0::2], levels[0][:, 1::2]))
        # For the word starting at symbol s, tree node n is stored at index 2s + n. Node 0 is unused.
        trees = np.hstack([levels[0], *levels]).ravel()
        starts = np.arange(0, words.size, size)
        while len(starts := starts[trees[2 * starts + 1] < no_rank * size]) > FEW_TREES:
            rank, offset = np.divmod(trees[2 * starts + 1], size)
            left = starts + offset
            right = next_pos[starts + offset]
            symbols[left], symbols[right] = self.merged[rank], GAP
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.concatenate([np.maximum(prev_pos[left], starts), left, right])
            base = np.tile(2 * starts, 3)
            node = size + (changed & (size - 1))
            keys = compute_leaf_keys(changed)
            for _ in levels:
                trees[base + node] = keys
                keys = np.minimum(keys, trees[base + (node ^ 1)])
                node = node >> 1
        for start in starts.tolist():
            self._finish(
                start,
                *map(
                    memoryview,
                    (
                        trees[2 * start : 2 * (start + size)],
                        symbols,
                        next_pos,
                        prev_pos,
                    ),
                ),
            )
        return symbols[:-1].reshape(words.shape)

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs)}

    def _finish(
        self,
        start: int,
        tree: memoryview,
        symbols: memoryview,
        next_pos: memoryview,
        prev_pos: memoryview,
    ) -> None:
        """Apply one tree's remaining merges in a scalar loop, once too few trees are active to justify vectorising."""
        size = len(tree) // 2
        no_rank = len(self.merged)
        ranks = self._ranks
        merged = memoryview(self.merged)
        while tree[1] < no_rank * size:
            rank, offset = divmod(tree[1], size)
            left = start + offset
            right = next_pos[start + offset]
            symbols[left], symbols[right] = merged[rank], GAP
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (max(prev_pos[left], start), right, left):
                rank = ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]], no_rank)
                offset = pos - start
                node, key = size + offset, rank * size + offset
                while node and tree[node] != key:
                    tree[node] = key
                    key, node = min(key, tree[node ^ 1]), node >> 1


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.sub, pattern, content.replace("\\", r"\\"))
        case {"type": "Lowercase"}:
            # This normalizer lowercases per character, so a capital sigma must not become a word-final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
    raise ValueError(f"Unsupported normalizer: {step}")


def _get_pretokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")


class BytePairCodec:
    """A byte-level BPE tokenizer. Raises ``ValueError`` if the tokenizer file uses an unsupported configuration."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        self.decoder = (spec["decoder"] or {}).get("type")
        options = [model.get(option) for option in UNSUPPORTED_OPTIONS]
        options += [
            token[flag]
            for token in spec["added_tokens"]
            for flag in UNSUPPORTED_TOKEN_FLAGS
        ]
        if (
            model["type"] != "BPE"
            or self.decoder not in (None, "ByteLevel")
            or any(options)
        ):
            raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")

        def get_steps(section: str, sequence_key: str) -> list[dict]:
            return (
                spec[section].get(sequence_key, [spec[section]])
                if spec[section]
                else []
            )

        self.normalizers = [
            _build_normalizer(step) for step in get_steps("normalizer", "normalizers")
        ]
        self.word = regex.compile(
            _get_pretokenizer_pattern(get_steps("pre_tokenizer", "pretokenizers"))
        )
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = dict.fromkeys(
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in model["merges"]
        )
        self.merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        alphabet = sorted(
            map(chr, [*PRINTABLE_BYTES, *NON_PRINTABLE_BYTES]),
            key=lambda char: char.translate(NON_PRINTABLE_BYTES),
        )
        self.byte_ids = np.array(
            [
                [vocab[char + suffix] for char in alphabet]
                for suffix in ("", word_suffix)
            ]
        )

        to_bytes = (
            (lambda token: token.translate(NON_PRINTABLE_BYTES).encode("latin-1"))
            if self.decoder
            else str.encode
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in vocab.items()
            if token not in self.special
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        self.size = max(id_to_bytes) + 1
        self.spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size)],
            pa.binary(),
        )
        self.lossless = (
            self.decoder == "ByteLevel" and not self.normalizers and not word_suffix
        )

    def encode(self, texts: Sequence[str], special: bool = True) -> pa.ListArray:
        """Return the token ids of each text. If ``special`` is false, special tokens are encoded as plain text."""
        # 0xFF never occurs in UTF-8, so this prefix keeps special tokens from colliding with ordinary words.
        prefixed = {
            token: b"\xff" + token.encode()
            for token in sorted(self.special, key=len, reverse=True)
            if special
        }
        pattern = f"({'|'.join(map(regex.escape, prefixed))})"
        words = list(prefixed.values())
        ends = [len(prefixed)]
        for text in texts:
            for i, part in enumerate(
                regex.split(pattern, text) if prefixed else [text]
            ):
                words += [prefixed[part]] if i % 2 else self._cut(part)
            ends.append(len(words))
        encoded = pa.array(words, pa.binary()).dictionary_encode()
        special_ids = pa.array(
            [[self.special[token]] for token in prefixed], pa.list_(pa.int32())
        )
        ids = pa.concat_arrays(
            [special_ids, self._encode_words(encoded.dictionary[len(prefixed) :])]
        ).take(encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(ends), ids.values)

    def _cut(self, text: str) -> list[str]:
        for normalize in self.normalizers:
            text = normalize(text)
        return self.word.findall(text, concurrent=False)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = text_sizes(words)
        offsets = counts_to_offsets(lengths)
        word_bytes = np.frombuffer(b"".join(words.to_numpy(False)), np.uint8)
        symbols = self.byte_ids[0, word_bytes]
        last_pos = offsets[1:] - 1
        symbols[last_pos] = self.byte_ids[1, word_bytes[last_pos]]
        padded_sizes = 1 << np.frexp(lengths)[1]
        for size in np.unique(padded_sizes):
            word_indices = np.flatnonzero(padded_sizes == size)[:, None]
            pos = offsets[word_indices] + np.arange(size)
            in_word = np.arange(size) < lengths[word_indices]
            symbols[pos[in_word]] = self.merges.apply(
                np.where(in_word, symbols.take(pos, mode="clip"), GAP)
            )[in_word]
        is_token = symbols != GAP
        return pa.ListArray.from_arrays(
            counts_to_offsets(is_token)[offsets].astype(np.int32),
            symbols[is_token].astype(np.int32),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < self.size)
        offsets = counts_to_offsets(in_vocab)[
            counts_to_offsets(list_sizes(ids))
        ].astype(np.int32)
        tokens = pa.ListArray.from_arrays(
            offsets, self.spellings.take(flat_ids[in_vocab])
        )
        joined = pc.binary_join(tokens, b"" if self.decoder else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode_texts(
    df: DataFrame,
    tokenizer_path: str,
    input_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each full text, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    Null or empty text yields an empty array. Rows are encoded independently of ids, duplicates and other columns.
    Characters newer than Python's Unicode tables may be classified differently than in ``tokenizers``.
    """
    codec = broadcast_model(df.sparkSession, BytePairCodec(tokenizer_path))

    def encode(texts: pa.Array) -> pa.ListArray:
        return codec.value.encode(texts.fill_null("").to_pylist())

    return df.withColumn(
        output_col, sliced_udf(encode, "array<int>", limit=SLICE_BYTES)(input_col)
    )


def decode_ids(
    df: DataFrame,
    tokenizer_path: str,
    input_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the decoded text of each id array, including special tokens. Null and empty arrays yield an empty string.

    If the tokenizer file defines no decoder, the raw vocabulary tokens are joined with spaces.
    """
    codec = broadcast_model(df.sparkSession, BytePairCodec(tokenizer_path))
    return df.withColumn(
        output_col,
        sliced_udf(lambda ids: codec.value.decode(ids), "string", list_sizes)(
            input_col
        ),
    )
