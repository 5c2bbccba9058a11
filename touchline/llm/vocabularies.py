"""Tokenizer files as encoders that give ids as arrays and know the bytes of each id.

A ``.model`` file is read by sentencepiece and a ``.json`` file by tokenizers.  An encoder is built from
the file's content, so Spark can send it to tasks that do not see the file."""

from __future__ import annotations

import json
import os
from functools import cached_property

import numpy as np
import sentencepiece
import tiktoken
import tokenizers
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE_MARK = "▁"
BYTE_PAIRS = 2
#: How a byte-level tokenizer splits texts into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


class Pieces:
    """A SentencePiece model."""

    def __init__(self, content: bytes) -> None:
        self.source = sentencepiece.SentencePieceProcessor(model_proto=content)
        form = model_format.ModelProto()
        form.ParseFromString(content)
        rules = form.normalizer_spec
        plain = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces and rules.escape_whitespaces
        #: Whether ids spell the text byte for byte and neighbouring ids alone decide what may follow what.
        self.local = plain and form.trainer_spec.model_type == BYTE_PAIRS
        #: Bytes that the first id has in front of the text.
        self.added = int(rules.add_dummy_prefix)

    @cached_property
    def bytes(self) -> list[bytes]:
        """What each id stands for."""
        source = self.source
        return [
            bytes([int(source.id_to_piece(i)[3:5], 16)])
            if source.is_byte(i)
            else b"" if source.is_control(i) else source.id_to_piece(i).replace(SPACE_MARK, " ").encode()
            for i in range(source.vocab_size())
        ]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return self.source.encode(texts, out_type="numpy", num_threads=1) if texts else []


class ByteLevel:
    """A tokenizers file.  One that merges bytes in the order of its ids runs on tiktoken, which gives the
    same ids several times as fast."""

    local = False
    added = 0

    def __init__(self, content: bytes) -> None:
        self.source = tokenizers.Tokenizer.from_str(content.decode())
        # Special strings in a text are ordinary text.
        self.source.encode_special_tokens = True
        form = json.loads(content)
        model, split = form["model"], form.get("pre_tokenizer") or {}
        self.vocabulary = model["vocab"] if model["type"] == "BPE" else {}
        self.byte_level = split.get("type") == "ByteLevel"
        merges = [m if isinstance(m, str) else " ".join(m) for m in model.get("merges", [])]
        made = [self.vocabulary.get(m.replace(" ", "")) for m in merges]
        plain = self.byte_level and not form.get("normalizer") and not form.get("post_processor")
        options = (split.get("add_prefix_space"), split.get("use_regex", True), model.get("ignore_merges", False))
        self.fast = None
        if plain and options == (False, True, False) and None not in made and made == sorted(set(made)):
            special = {t["id"] for t in form["added_tokens"]}
            ranks = {self.bytes[i]: i for i in self.vocabulary.values() if i not in special}
            self.fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def bytes(self) -> list[bytes]:
        """What each id stands for; printable characters stand for the 256 bytes."""
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
        out = [b""] * (max(self.vocabulary.values()) + 1)
        for token, i in self.vocabulary.items():
            out[i] = bytes(map(byte_of.__getitem__, token)) if all(c in byte_of for c in token) else token.encode()
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._one(t) for t in texts]

    def _one(self, text: str) -> np.ndarray:
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
            except ValueError:
                pass  # a run of white space longer than its word search can take
        return np.array(self.source.encode(text, add_special_tokens=False).ids, np.int32)


def encoder(content: bytes) -> Pieces | ByteLevel:
    """The encoder for a tokenizer file's content."""
    return ByteLevel(content) if content.lstrip()[:1] == b"{" else Pieces(content)
