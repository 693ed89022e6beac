"""Turning texts into token ids with a vocabulary file of the ``tokenizers`` library."""

import codecs
import json
import os
import string
from array import array
from itertools import batched, compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wildgrid.llm.text import flatten_bytes

# A word of Latin, Greek or Cyrillic letters, which a byte-level tokenizer hands to its model in one piece.
_SINGLE_PRETOKEN_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ωЀ-ҁ]{1,32}$"


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes whole texts, adds no special tokens, and ends each with ``end_id``.

    A plain byte-level tokenizer never merges across the end of a word. Its texts are cut there, and the library sees
    each distinct word once, which gives the same ids several times faster. Any other tokenizer gets the texts uncut.
    Broadcast an encoder, and each worker keeps its ``remembered_words`` between tasks.
    """

    def __init__(
        self,
        tokenizer_file: str | None = None,
        end_id: int = 0,
        remembered_words: int = 400_000,
    ):
        self._tokenizer = Tokenizer.from_file(tokenizer_file or default_tokenizer())
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(self._tokenizer.to_str())
        self._by_word = _is_plain_byte_level(spec)
        marks = set(string.punctuation).difference(
            *(token["content"] for token in spec["added_tokens"])
        )
        self._is_mark = np.array([chr(byte) in marks for byte in range(256)])
        self._end_id = end_id
        self._capacity = remembered_words if self._by_word else 0
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        is_cut = (
            self._word_ends(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        words = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        packed, word_offsets = flatten_bytes(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        bounds = word_offsets[np.searchsorted(cuts, offsets)] // 4
        ids = np.insert(packed.view(np.int32), bounds[1:], self._end_id)
        return pa.ListArray.from_arrays(
            pa.array(bounds + np.arange(len(bounds)), pa.int32()), ids
        )

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Marks the places before a space, around a lone line break, and between a letter and a punctuation mark."""
        printable = (data > 0x20) & (data < 0x7F)
        visible = printable.copy()
        visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
        is_cut[1:-1] |= is_cut[:-2] & (data[:-1] == 0x0A) & printable[1:]
        after_letters = np.flatnonzero(letter[:-1] & printable[1:] & ~letter[1:]) + 1
        is_cut[after_letters] = self._is_mark[data[after_letters]]
        return is_cut

    def _packed_ids(self, distinct: pa.Array) -> pa.Array:
        words = distinct.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, words))
        new = np.array(
            [place for place, ids in enumerate(packed) if ids is None], np.int64
        )
        one_piece = pc.match_substring_regex(
            distinct.take(new), _SINGLE_PRETOKEN_PATTERN
        ).to_numpy(zero_copy_only=False)
        one_piece = one_piece & self._by_word
        for chosen, encode in (
            (one_piece, self._through_model),
            (~one_piece, self._through_tokenizer),
        ):
            for places in batched(new[chosen].tolist(), 1024):
                for place, ids in zip(
                    places, encode([words[place] for place in places])
                ):
                    packed[place] = ids
        short = compress(new.tolist(), pc.binary_length(distinct).to_numpy()[new] <= 32)
        room = self._capacity - len(self._known)
        self._known.update(
            (words[place], packed[place]) for place in islice(short, room)
        )
        return pa.array(packed, pa.large_binary())

    def _through_model(self, words: list[str]) -> list[bytes]:
        alphabet = _byte_alphabet()
        tokenize = self._tokenizer.model.tokenize
        spelled, _ = codecs.charmap_decode(",".join(words).encode(), "strict", alphabet)
        return [
            array("i", [token.id for token in tokenize(word)]).tobytes()
            for word in spelled.split(",")
        ]

    def _through_tokenizer(self, texts: list[str]) -> list[bytes]:
        # A task has one core, so the library must not start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("i", encoding.ids).tobytes() for encoding in encodings]


def _byte_alphabet() -> str:
    """How byte-level vocabularies spell each byte: a visible one as itself, the others in turn from U+0100 on."""
    stand_ins = map(chr, range(0x100, 0x200))
    return "".join(
        sign if sign.isprintable() and sign != " " else next(stand_ins)
        for sign in map(chr, range(256))
    )


def _is_plain_byte_level(spec: dict) -> bool:
    def can_be_cut_around(token: dict) -> bool:
        text = token["content"]
        is_greedy = token["lstrip"] or token["rstrip"] or token["single_word"]
        return text.split() == [text] and not text.isalpha() and not is_greedy

    splitter = spec["pre_tokenizer"] or {}
    return (
        spec["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
        and all(map(can_be_cut_around, spec["added_tokens"]))
    )
