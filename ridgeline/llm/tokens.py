"""Token ids of whole texts with a public tokenizer file.

``.model`` files go to sentencepiece and ``.json`` files to tokenizers.  Where a
``.json`` file holds plain byte-level BPE, whose ids are in merge order, its
vocabulary is run by tiktoken instead: the ids are the same and come four times
faster.  Strings of special tokens inside a text become those tokens, which is
the default of the tokenizers library.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array

import numpy as np

#: The split pattern of the byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of blanks from this length on are left to the tokenizers library: tiktoken takes quadratic time for them, and gives up on a million.
LONG_BLANKS = 5_000
_LONG_RUN = re.compile(rf"\s{{{LONG_BLANKS}}}")

_encoders: dict[str, object] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def file_digest(path: str) -> str:
    """The version of a tokenizer: the SHA-256 of its file, in hex."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


class LibraryEncoder:
    """Ids of whole texts from the tokenizers or sentencepiece library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.size = model.get_piece_size()
            self._encode = lambda text: model.encode(text)
        else:
            import tokenizers

            model = tokenizers.Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self.size = model.get_vocab_size()
            self._encode = lambda text: model.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return np.asarray(self._encode(text), dtype="<u4").tobytes()


class ByteLevelEncoder:
    """The ids of a byte-level BPE ``.json`` file, run by tiktoken."""

    def __init__(self, spec: dict, path: str):
        import tiktoken

        self._path = path

        # Printable Latin-1 characters stand for their own byte, the 68 others for characters from 256 on.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
        self.size = max([*ranks.values(), *special.values()]) + 1
        self._special = list(special)
        self._model = tiktoken.Encoding("vocabulary", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @staticmethod
    def fits(spec: dict) -> bool:
        """Whether a tokenizer file is plain byte-level BPE with ids in merge order."""
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        if spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            return False
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]) or model.get("ignore_merges"):
            return False
        merged = ("".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"])
        return all(model["vocab"].get(piece) == 256 + i for i, piece in enumerate(merged))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if len(text) >= LONG_BLANKS and _LONG_RUN.search(text):
            return LibraryEncoder(self._path).encode(text)
        if any(s in text for s in self._special):
            return array("I", self._model.encode(text, allowed_special="all")).tobytes()
        return array("I", self._model.encode_ordinary(text)).tobytes()


def encoder(path: str) -> LibraryEncoder | ByteLevelEncoder:
    """This process's encoder for a tokenizer file, made once."""
    if path not in _encoders:
        spec = {}
        if path.endswith(".json"):
            with open(path, encoding="utf-8") as f:
                spec = json.load(f)
        _encoders[path] = ByteLevelEncoder(spec, path) if spec and ByteLevelEncoder.fits(spec) else LibraryEncoder(path)
    return _encoders[path]
