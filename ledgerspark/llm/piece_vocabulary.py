"""Load the vocabulary of a SentencePiece model file."""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from sentencepiece import SentencePieceProcessor

SPACE = "▁"

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES_FIELD = 1
_TRAINER_FIELD = 2
_TYPE_FIELD = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


@dataclass(frozen=True)
class PieceVocabulary:
    """A unigram or BPE vocabulary. `ids` maps normal pieces to token IDs; `byte_ids` is empty without byte fallback."""

    model: bytes
    merges_pairs: bool
    ids: dict[str, int]
    scores: list[float]
    spellings: list[bytes]
    unknown_id: int
    byte_ids: list[int]

    @classmethod
    def load(cls, path: str | Path) -> "PieceVocabulary":
        """Load a local model file. Its contents are serialized with the job, so executors do not need the file."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, model: bytes) -> "PieceVocabulary":
        """Raises `ValueError` for word and character models, and for user-defined or unused pieces."""
        processor = SentencePieceProcessor(model_proto=model)
        fields = list(_iter_protobuf_fields(model))
        piece_types = [
            dict(_iter_protobuf_fields(value)).get(_TYPE_FIELD, _NORMAL)
            for field, value in fields
            if field == _PIECES_FIELD
        ]
        model_type = dict(
            _iter_protobuf_fields(dict(fields).get(_TRAINER_FIELD, b""))
        ).get(_TYPE_FIELD, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or not set(piece_types) <= {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        pieces = processor.id_to_piece(list(range(len(piece_types))))
        return cls(
            model=model,
            merges_pairs=model_type == _BPE,
            ids={
                piece: piece_id
                for piece_id, piece in enumerate(pieces)
                if piece_types[piece_id] == _NORMAL
            },
            scores=processor.get_score(list(range(len(piece_types)))),
            spellings=list(map(_decode_piece, pieces, piece_types)),
            unknown_id=processor.unk_id(),
            byte_ids=(
                processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
                if _BYTE in piece_types
                else []
            ),
        )

    def normalizer(self):
        """Return the model's function for normalizing a list of texts, which also replaces spaces with `SPACE`."""
        return SentencePieceProcessor(model_proto=self.model).normalize


def _decode_piece(piece: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes.fromhex(piece[3:5])
    return {_CONTROL: "", _UNKNOWN: " ⁇ "}.get(kind, piece.replace(SPACE, " ")).encode()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
