"""Trie-based byte-pair encoding (BPE) and decoding.

Dropping the last token of an encoding leaves the encoding of the remaining prefix. A prefix's state is therefore
just its last token, which can be computed from the last tokens of shorter prefixes. Each task inserts its
uncached words into a trie and propagates these states in a depth-first traversal. A prefix is thus encoded
once for all words that share it, and the cost is linear in word length. No text is shuffled.

The ``tokenizers`` library supplies only the Unicode normalisation and pre-tokenization defined in the file.
"""

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from inkmeter.llm.batches import (
    BatchTransform,
    list_array,
    map_column,
    lengths_to_offsets,
    python_values,
    get_string_buffers,
)
from inkmeter.llm.rows import null_to_empty

# Each task clears its caches once they hold more than this many chunks and token pairs combined.
MEMO_ENTRIES = 1_000_000
# Longer chunks rarely repeat, and caching them would make memory usage depend on the input.
MAX_CACHED_CHUNK_LENGTH = 64

NO_TOKEN = -1
# In the trie, a word's last symbol is shifted by this many code points, so no word is a prefix of another.
WORD_END_SHIFT = 0x200

# Latin letters, which are normalised independently and never create a word boundary.
PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x130))))
# Validation text: a vocabulary is rejected if chunking changes how this text is encoded.
PROBE_TEXT = f"It's {PLAIN_LETTERS}, camelCase;\nno. 12345 ?!\n\n  é́ a.b don't:\nend "

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in PRINTABLE_BYTES]
SYMBOL_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(0x100 + n): b for n, b in enumerate(NON_PRINTABLE_BYTES)
}


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary whose merged tokens are numbered in the order of their merges."""

    ids: dict[str, int]
    merges: dict[tuple[int, int], int]
    specials: dict[str, int]
    word_end: str
    decodes_to_bytes: bool
    normalizer: Normalizer | None
    splitter: PreTokenizer

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file. Raises ``ValueError`` for unsupported models."""
        tokenizer = Tokenizer.from_file(str(path))
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        if model["type"] != "BPE" or not SYMBOL_TO_BYTE.keys() <= model["vocab"].keys():
            raise ValueError(f"{path} is not a byte-level BPE vocabulary")
        if (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or model["ignore_merges"]
        ):
            raise ValueError(
                f"{path} uses dropout, subword prefixes or whole-word lookups"
            )
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"{path} uses the decoder {decoder}")
        ids = model["vocab"]
        merges = {
            (ids[left], ids[right]): ids[left + right]
            for left, right in model["merges"]
        }
        if list(merges.values()) != sorted(set(merges.values())) or any(
            max(p) >= t for p, t in merges.items()
        ):
            raise ValueError(
                f"{path} does not number its tokens in the order of their merges"
            )
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        word_end = model["end_of_word_suffix"] or ""
        vocabulary = cls(
            ids,
            merges,
            special_tokens,
            word_end,
            bool(decoder),
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
        )
        probe_text = PROBE_TEXT + " ".join(special_tokens)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        (encoded,) = TextEncoder(vocabulary)(pa.array([probe_text]))
        if encoded.to_pylist() != [
            tokenizer.encode(probe_text, add_special_tokens=False).ids
        ]:
            raise ValueError(f"{path} does not split words at spaces and punctuation")
        return vocabulary

    def words(self, text: str) -> list[str]:
        """Normalise and pre-tokenize a text that has no special tokens. Each output character represents one byte."""
        text = (
            self.normalizer.normalize_str(text) if self.normalizer is not None else text
        )
        return [word for word, _ in self.splitter.pre_tokenize_str(text)]

    def spellings(self) -> pa.Array:
        """Return the decoded bytes of each token, indexed by id. Unused ids are null."""
        id_to_bytes = {
            token_id: token.encode()
            for token, token_id in (self.ids | self.specials).items()
        }
        if self.decodes_to_bytes:
            regular_tokens = self.ids.keys() - self.specials.keys()
            id_to_bytes |= {
                self.ids[token]: bytes(map(SYMBOL_TO_BYTE.get, token))
                for token in regular_tokens
            }
        return pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary())


def mark_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + WORD_END_SHIFT)


def build_trie(words: Iterable[str]) -> dict:
    """Build a nested-dict trie of distinct, end-marked words. A single-word subtree is stored as the word itself."""
    root: dict = {}
    for word in words:
        node = root
        for depth, symbol in enumerate(word, 1):
            child = node.setdefault(symbol, word)
            if child is word:
                break
            if isinstance(child, str):
                child = node[symbol] = {child[depth]: child}
            node = child
    return root


class TrieEncoder:
    """Encodes sets of words, processing each common prefix only once."""

    def __init__(self, vocabulary: Vocabulary):
        self.merges = vocabulary.merges
        self.symbol_ids = {symbol: vocabulary.ids[symbol] for symbol in SYMBOL_TO_BYTE}
        self.symbol_ids |= {
            mark_end(symbol): vocabulary.ids[symbol + vocabulary.word_end]
            for symbol in SYMBOL_TO_BYTE
        }
        self.length = [1] * (max(vocabulary.ids.values()) + 1)
        self.right_part = [NO_TOKEN] * len(self.length)
        for (left, right), merged in self.merges.items():
            self.length[merged], self.right_part[merged] = (
                self.length[left] + self.length[right],
                right,
            )
        self.grown: dict[int, int] = {}

    def _grow(self, prev_token: int, token: int) -> int:
        """Return the token that ``token`` merges into, or ``NO_TOKEN`` if no merge applies.

        ``prev_token`` is the last token of the preceding text when encoded on its own. As merges are applied, the
        left neighbours of ``token`` are the right children of ``prev_token``, innermost first. ``token`` merges
        with the first neighbour for which that merge ranks ahead of the neighbour's own leftward merge.
        """
        result, rank_limit = NO_TOKEN, len(self.length)
        while prev_token != NO_TOKEN:
            if (
                merged := self.merges.get((prev_token, token), rank_limit)
            ) < rank_limit:
                result = merged
            prev_token, rank_limit = self.right_part[prev_token], prev_token
        return result

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each word with its token ids packed as 32-bit integers. Words must be distinct and end-marked."""
        token_lengths = self.length
        merge_cache = self.grown
        vocab_size = len(self.length)
        symbol_ids = self.symbol_ids
        last_tokens = [NO_TOKEN]
        stack = [iter(build_trie(words).items())]
        while stack:
            for edge, child in stack[-1]:
                depth = len(stack) - 1
                is_leaf = isinstance(child, str)
                del last_tokens[depth + 1 :]
                for symbol in child[depth:] if is_leaf else edge:
                    depth, token = depth + 1, symbol_ids[symbol]
                    while start := depth - token_lengths[token]:
                        pair_key = last_tokens[start] * vocab_size + token
                        if (merged := merge_cache.get(pair_key)) is None:
                            merged = merge_cache[pair_key] = self._grow(
                                last_tokens[start], token
                            )
                        if merged == NO_TOKEN:
                            break
                        token = merged
                    last_tokens.append(token)
                if not is_leaf:
                    stack.append(iter(child.items()))
                    break
                yield child, self._trace_back(last_tokens)
            else:
                stack.pop()

    def _trace_back(self, last_tokens: list[int]) -> bytes:
        tokens, depth = array("i"), len(last_tokens) - 1
        while depth:
            tokens.append(token := last_tokens[depth])
            depth -= self.length[token]
        return tokens[::-1].tobytes()


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries, so that most chunks are single words.

    Splits occur before a space adjacent to a visible ASCII character, between a letter and a punctuation mark or
    line feed, and after a line feed between two visible characters.
    """
    data, offsets = get_string_buffers(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[1:-1] |= is_letter[:-1] & np.isin(
        data[1:], list(b".,;:!?\n"), kind="sort"
    )
    is_boundary[2:-1] |= (data[1:-1] == ord("\n")) & is_visible[:-2] & is_visible[2:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)


class TextEncoder:
    """Encodes batches of texts, caching the encoded chunks."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.trie_encoder = TrieEncoder(vocabulary)
        specials_by_length = sorted(vocabulary.specials, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, specials_by_length)) or '(?!)'})"
        )
        self.plain_pattern = re.compile(f" ?[{PLAIN_LETTERS}]+")
        letter_to_symbols = {
            letter: vocabulary.words(letter)[0] for letter in PLAIN_LETTERS
        }
        self.plain_spelling = str.maketrans(
            letter_to_symbols | {" ": vocabulary.words(" a")[0][:-1]}
        )
        self.memo: dict[str, bytes] = {}

    def _split(self, chunk: str) -> tuple[str | int, ...]:
        """Split a chunk into end-marked words, replacing special tokens with their ids."""
        if self.plain_pattern.fullmatch(chunk):
            return (mark_end(chunk.translate(self.plain_spelling)),)
        pieces: list[str | int] = []
        for i, part in enumerate(self.special_pattern.split(chunk)):
            pieces += (
                [self.vocabulary.specials[part]]
                if i % 2
                else map(mark_end, self.vocabulary.words(part))
            )
        return tuple(pieces)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        if len(self.memo) + len(self.trie_encoder.grown) > MEMO_ENTRIES:
            self.memo.clear()
            self.trie_encoder.grown.clear()
        encoded = list(map(self.memo.get, chunks))
        cache_misses = {
            i: self._split(chunks[i])
            for i, cached in enumerate(encoded)
            if cached is None
        }
        packed_ids = {
            token_id: array("i", [token_id]).tobytes()
            for token_id in self.vocabulary.specials.values()
        }
        packed_ids.update(
            self.trie_encoder.encode(
                set(chain.from_iterable(cache_misses.values())) - packed_ids.keys()
            )
        )
        for i, pieces in cache_misses.items():
            encoded[i] = b"".join(map(packed_ids.get, pieces))
            if len(chunks[i]) <= MAX_CACHED_CHUNK_LENGTH:
                self.memo[chunks[i]] = encoded[i]
        return encoded

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        chunks, first_chunk_indices = _split_into_chunks(texts)
        chunks = chunks.dictionary_encode()
        encoded = pa.array(
            self._encode_chunks(python_values(chunks.dictionary)), pa.large_binary()
        )
        packed_ids, offsets = get_string_buffers(encoded.take(chunks.indices))
        return [
            list_array(offsets[first_chunk_indices] // 4, packed_ids.view(np.int32))
        ]


def _make_decoder(vocabulary: Vocabulary) -> BatchTransform:
    token_bytes = vocabulary.spellings()
    separator = b"" if vocabulary.decodes_to_bytes else b" "

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        ids = id_lists.flatten().fill_null(NO_TOKEN).to_numpy()
        tokens = token_bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
        )
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(list_array(offsets, tokens.drop_null()), separator)
        return [
            pa.array(
                [text.decode(errors="replace") for text in python_values(joined)],
                pa.string(),
            )
        ]

    return decode_batch


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(id_column, null_to_empty(text_column).alias(text_column))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id and untruncated ``token_ids``, matching ``tokenizers`` without added special tokens.

    Special tokens in the text map to their ids. Null or empty text yields no tokens. Rows are independent, so
    null ids and duplicate rows pass through and empty input gives empty output. Other columns are dropped.
    """
    texts = _select_texts(docs, id_column, text_column)
    return map_column(
        texts, text_column, TextEncoder(vocabulary), "token_ids array<int>"
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace the ``decoded`` column with the text of each row's token ids, including special tokens.

    If the vocabulary has no decoder, tokens are joined with spaces. A byte-level decoder replaces invalid UTF-8
    with U+FFFD. Null and unknown ids are skipped, and a null or empty list decodes to an empty string.
    """
    ids_df = encoded.withColumn("decoded", col(ids_column))
    return map_column(ids_df, "decoded", _make_decoder(vocabulary), "decoded string")


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""
    encoder = TextEncoder(vocabulary)
    decoder = _make_decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        (ids,) = encoder(texts)
        return [ids, *decoder(ids)]

    texts = _select_texts(docs, id_column, text_column)
    return map_column(
        texts, text_column, encode_and_decode, "token_ids array<int>, decoded string"
    )
