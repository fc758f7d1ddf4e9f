"""Token bytes of public tokenizer files. Every file is read on the machine that builds the plan."""

from __future__ import annotations

import base64
import json
import os

import sentencepiece

#: How the byte-level tokenizers cut a text before they merge bytes within each piece.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a line for each token, its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _visible_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for themselves, the
    others, in order, for the characters from U+0100."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


def read_byte_level(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE file in JSON, without its special tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    byte = _visible_bytes()
    return {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


def piece_bytes(model: bytes) -> list[bytes]:
    """The bytes of each piece of a sentencepiece model, by id."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)]
