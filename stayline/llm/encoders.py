"""A common interface to tokenizer files from different libraries: encode texts and look up token bytes by id."""

import json
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc

from stayline.llm.byte_bpe import Vocabulary

# Byte-level tokenizer files store visible bytes as Latin-1 characters and map the rest to code points from U+0100.
UNICODE_TO_BYTE = dict(
    enumerate(
        (byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()), 256
    )
)
# SentencePiece represents a space with this character.
PIECE_SPACE = "▁"


class Encoder(Protocol):
    """A tokenizer whose ``tokens`` map each id to its bytes. No token spans a word and the following space."""

    tokens: pa.Array

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts that start with a space into token ids. Special token strings are treated as plain text."""


def vocab_entry_to_bytes(entry: str) -> bytes:
    return entry.translate(UNICODE_TO_BYTE).encode("latin-1")


def load_byte_level_bpe(tokenizer_json: str) -> Encoder:
    """Load a byte-level BPE encoder from the contents of a ``tokenizer.json``."""
    spec = json.loads(tokenizer_json)
    vocab = spec["model"]["vocab"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "Only a byte-level tokenizer with the standard split and no normaliser is supported."
        )
    merged_ids = [
        vocab["".join(merge).replace(" ", "")] for merge in spec["model"]["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError("The tokens must be numbered in the order of their merges.")
    special_tokens = {token["content"] for token in spec["added_tokens"]}
    return Vocabulary(
        {
            vocab_entry_to_bytes(entry): rank
            for entry, rank in vocab.items()
            if entry not in special_tokens
        }
    )


class SentencePieceEncoder:
    """Encoder for a SentencePiece model that prepends a space to each text. Requires ``sentencepiece`` on executors."""

    def __init__(self, model_proto: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model_proto)
        tokens = list(map(self._bytes, range(len(self.processor))))
        if any(b" " in token.lstrip(b" ") for token in tokens):
            raise ValueError(
                "Only a model whose pieces stay within words is supported."
            )
        self.tokens = pa.array(tokens, pa.binary())

    def _bytes(self, token_id: int) -> bytes:
        piece = self.processor.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self.processor.is_byte(token_id)
            else piece.replace(PIECE_SPACE, " ").encode()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        unprefixed_texts = (
            pc.utf8_slice_codeunits(texts, 1).to_numpy(zero_copy_only=False).tolist()
        )
        return pa.array(
            self.processor.encode(unprefixed_texts, num_threads=1), pa.list_(pa.int32())
        )
