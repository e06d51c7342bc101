"""Encoding text into the ids of a SentencePiece model, and decoding ids.

A text is cut into marked words: a word with the blanks before it, written as
marks.  The distinct marked words of many texts are sorted, which makes them
the leaves of a trie in depth-first order, and a forward (Viterbi) pass walks
along it: for every prefix it keeps the best path of pieces that spells it, so
words that begin alike share all steps of their common beginning.

For unigram models the best path is the one with the highest sum of scores.
For byte-pair models it is the only path on which every two neighbours would
also stay apart if their joined text were merged by itself.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.words import slices, text_bytes
from growthkit.sources.tables import read_table

MARK = "▁"
UNIGRAM, BYTE_PAIRS = 1, 2
#: Text whose marked words are encoded together; more text shares more words.
SLICE_BYTES = 4 << 20
#: Answers that a model remembers about pairs of pieces.
KNOWN_PAIRS = 200_000
MODEL_FILE = "piece_bpe_32k.model"


class PieceModel:
    """The pieces of a model file's content, with byte fallback and no text normalisation."""

    def __init__(self, content: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(content)
        norm, self.kind = proto.normalizer_spec, proto.trainer_spec.model_type
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
            raise ValueError("only models that keep texts as they are can be used")
        if self.kind not in (UNIGRAM, BYTE_PAIRS) or not proto.trainer_spec.byte_fallback:
            raise ValueError("only unigram and byte-pair models with byte fallback can be used")
        self.ids: dict[str, int] = {}
        self.byte_ids = [0] * 256
        self.spelled: list[bytes] = []
        scores = {}
        for i, piece in enumerate(proto.pieces):
            text = b""
            if piece.type == piece.BYTE:
                text = bytes([int(piece.piece[1:-1], 16)])
                self.byte_ids[text[0]] = i
            elif piece.type in (piece.NORMAL, piece.USER_DEFINED):
                text = piece.piece.replace(MARK, " ").encode()
                self.ids[piece.piece] = i
                scores[piece.piece] = piece.score
            self.spelled.append(text)
        self.scores = scores
        self.unknown = min(scores.values()) - 10
        self.longest = max(map(len, scores))
        self.apart: dict[tuple[str, str], bool] = {}

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces ends with just these two."""
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) >= KNOWN_PAIRS:
                self.apart.clear()
            known = self.apart[left, right] = self._merged(left + right) == ([left, right] if left else [right])
        return known

    def _merged(self, text: str) -> list[str]:
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def encode_sorted(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of sorted words, one after the other, and how many each word has."""
        step = self._pair_step if self.kind == BYTE_PAIRS else self._unigram_step
        ids, byte_ids = self.ids, self.byte_ids
        # For each prefix length: score and last piece of its best path, and where that piece starts.
        best, last, back = [0.0], [""], [0]
        before, flat, lengths = "", array("i"), array("i")
        for word in words:
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del best[same + 1 :], last[same + 1 :], back[same + 1 :]
            step(word, same + 1, best, last, back)
            before, end, found = word, len(word), []
            while end:
                if last[end]:
                    found.append(ids[last[end]])
                else:
                    found.extend([byte_ids[b] for b in reversed(word[end - 1].encode())])
                end = back[end]
            found.reverse()
            flat.extend(found)
            lengths.append(len(found))
        return np.array(flat, np.int32), np.array(lengths, np.int64)

    def _pair_step(self, word: str, at: int, best: list[float], last: list[str], back: list[int]) -> None:
        """Extends the paths to all prefixes of ``word`` from length ``at`` on."""
        ids, apart, longest = self.ids, self.apart, self.longest
        for end in range(at, len(word) + 1):
            start, stop = end - 1, end - longest - 1 if end > longest else -1
            while start > stop:
                part = word[start:end]
                if part in ids:
                    pair = last[start], part
                    if apart[pair] if pair in apart else self.stay_apart(*pair):
                        break
                start -= 1
            else:
                start, part = end - 1, ""  # an unknown character merges with nothing
            last.append(part)
            back.append(start)
        best.extend([0.0] * (len(last) - len(best)))

    def _unigram_step(self, word: str, at: int, best: list[float], last: list[str], back: list[int]) -> None:
        """The same for scored pieces; an unknown character scores less than any piece."""
        scores = self.scores
        for end in range(at, len(word) + 1):
            top, piece, start = best[end - 1] + self.unknown, "", end - 1
            for begin in range(max(0, end - self.longest), end):
                part = word[begin:end]
                if part in scores and best[begin] + scores[part] > top:
                    top, piece, start = best[begin] + scores[part], part, begin
            best.append(top)
            last.append(piece)
            back.append(start)


def _marked_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All marked words of the texts, and the number of each text's first one."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), MARK, " ")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    data, bounds = text_bytes(texts)
    blank, line = data == 0x20, data == 0x0A
    starts = np.ones(len(data), bool)
    starts[1:] = line[1:] | line[:-1] | (blank[1:] & ~blank[:-1])
    starts[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(starts)
    offsets = np.append(starts, len(data)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))
    return words, np.searchsorted(starts, bounds)


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.Array:
    """A list of ids for each text."""
    words, first = _marked_words(texts)
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    distinct = pc.replace_substring(coded.dictionary.take(order), " ", MARK).to_pylist()
    flat, lengths = model.encode_sorted(distinct)
    index = np.empty(len(order), np.int64)
    index[order.to_numpy()] = np.arange(len(order))
    index = index[coded.indices.to_numpy()]
    ids = _gather(flat, (np.cumsum(lengths) - lengths)[index], lengths[index])
    ends = np.concatenate([[0], np.cumsum(lengths[index])])[first]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))


def decode_ids(model: PieceModel, ids: pa.Array) -> pa.Array:
    """The text of each list of ids; bytes that form no character become U+FFFD."""
    if isinstance(ids, pa.ChunkedArray):
        ids = ids.combine_chunks()
    ids = pc.fill_null(ids, pa.scalar([], ids.type)) if ids.null_count else ids
    spelled = pa.array(model.spelled, pa.large_binary()).take(ids.flatten())
    data, at = text_bytes_of_binary(spelled)
    ends = at[np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))]).astype(np.int64)]
    raw = data.tobytes()
    whole = [raw[a + (raw[a : a + 1] == b" ") : b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
    return pa.array([t.decode(errors="replace") for t in whole], pa.string())


def text_bytes_of_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of binary values and where each starts, with one more entry for the end."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data, bounds


def _model_content(model_path: str | None) -> bytes:
    """The model file's bytes, read once where the job is planned; a vocabulary has a fixed size."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model_path: str | None = None, check: bool = False) -> DataFrame:
    """Adds ``piece_ids``, the model's ids of ``text``, to every row; all columns stay.

    Null and empty texts get an empty list.  An existing piece_ids column is
    replaced.  With ``check``, ``restored`` tells whether decoding the ids gives
    the text back (null counts as empty).  Pieces write a blank as U+2581, so a
    text with that character comes back with a blank in its place.  ``model_path`` defaults to the
    byte-pair model in the folder that TOKENIZER_DIR names.
    """
    content = docs.sparkSession.sparkContext.broadcast(_model_content(model_path))
    docs = docs.drop("piece_ids", *["restored"] * check)
    made = {"piece_ids": "array<int>"} | ({"restored": "boolean"} if check else {})
    schema = docs.withColumns({name: F.lit(None).cast(kind) for name, kind in made.items()}).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(content.value)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids = encode_texts(model, part["text"])
                arrays = [*part.columns, ids]
                if check:
                    arrays.append(pc.equal(decode_ids(model, ids), pc.fill_null(part["text"], "").cast(pa.string())))
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Adds ``text``, spelled by each row's ``piece_ids`` (null: empty text), replacing any text there."""
    content = encoded.sparkSession.sparkContext.broadcast(_model_content(model_path))
    encoded = encoded.drop("text")
    schema = encoded.withColumn("text", F.lit("")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(content.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, decode_ids(model, batch["piece_ids"])], names=schema.names
            )

    return encoded.mapInArrow(decode, schema)


def encoded_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's piece ids, their number, and whether they decode to its text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, check=True).select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored"
    )
