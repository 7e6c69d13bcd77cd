"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Encoding keeps an agenda of adjacent symbol pairs ordered by score: the pair
whose joined text has the best score is merged first, the leftmost of equals,
until no pair joins to a piece of the vocabulary.  Characters without a piece
become their UTF-8 bytes.

Short parts of text are merged together: those of one length form a matrix whose
rows each give up their best pair per step.  Longer ones use a heap.

No piece holds a space marker after another character, nor a line break, so
merges never cross those places; text is cut there and each distinct part is
encoded once per task and remembered.  Every newly encoded part is compared with the
sentencepiece library before its batch is returned.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.tables import read_table

MARK = "▁"  # stands for a space inside pieces
# Distinct parts remembered per task; the memory is emptied before it would exceed this.
REMEMBERED = 700_000
# Texts encoded together; bounds the ids held at once.
ROWS = 1000
# Longest part merged in a matrix.
SHORT = 48
NO_PAIR = 1 << 40


class PieceCodec:
    """Encodes text to piece ids and back, for one BPE model file with byte fallback."""

    def __init__(self, model: str, check: bool = True):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model)
        count = self.library.get_piece_size()
        names = [self.library.id_to_piece(i) for i in range(count)]
        plain = [i for i in range(count) if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i))]
        self.ids = {names[i]: i for i in plain}
        self.score = {names[i]: self.library.get_score(i) for i in plain}
        self.byte_ids = {int(names[i][1:-1], 16): i for i in range(count) if self.library.is_byte(i)}
        self.bytes_of = [b""] * count
        for i in plain:
            self.bytes_of[i] = names[i].replace(MARK, " ").encode()
        for value, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([value])
        self.begin, self.end, self.check = self.library.bos_id(), self.library.eos_id(), check
        if any("\n" in p or re.search(f"[^{MARK}]{MARK}", p) for p in self.ids):
            raise ValueError("the vocabulary merges across spaces or line breaks")
        self.known: dict[str, bytes] = {"": b""}
        self._prepare_pairs()

    def _symbol(self, text: str) -> int | None:
        """Number of a symbol: its piece id, or a number past all ids for a character without a piece."""
        return self.ids.get(text, len(self.bytes_of) + ord(text) if len(text) == 1 else None)

    def _prepare_pairs(self) -> None:
        """Sorted table of symbol pairs that join to a piece, and the rank of each piece by score."""
        pairs = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pair_keys = np.array(sorted(pairs) or [-1], np.int64)
        self.pair_joined = np.array([pairs.get(key, -1) for key in self.pair_keys.tolist()], np.int64)
        scores = np.array([self.library.get_score(i) for i in range(len(self.bytes_of))])
        self.rank = np.append(np.unique(-scores, return_inverse=True)[1], NO_PAIR)  # the last one answers for -1
        self.symbol_of = np.arange(0x110000, dtype=np.int64) + len(self.bytes_of)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Piece id of each joined pair, -1 where there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_joined[at], -1)

    def _merge_alike(self, parts: list[str]) -> dict[str, bytes]:
        """Ids of parts that all have the same short length."""
        code_points = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4").reshape(len(parts), -1)
        symbols, owner, done = self.symbol_of[code_points], np.arange(len(parts)), {}
        agenda = self.rank[self._join(symbols[:, :-1], symbols[:, 1:])]
        while len(owner):
            width = symbols.shape[1]
            best = agenda.argmin(axis=1) if width > 1 else np.zeros(len(owner), int)
            rows = np.arange(len(owner))
            open_ = agenda[rows, best] < NO_PAIR if width > 1 else np.zeros(len(owner), bool)
            ended = symbols[~open_]
            whole, spelled = ended.astype("<u4").tobytes(), (ended >= len(self.bytes_of)).any(axis=1)
            for i, (k, odd) in enumerate(zip(owner[~open_].tolist(), spelled.tolist())):
                done[parts[k]] = self._with_bytes(ended[i].tolist()) if odd else whole[4 * width * i : 4 * width * (i + 1)]
            symbols, agenda, owner, best = symbols[open_], agenda[open_], owner[open_], best[open_]
            if not len(owner):
                break
            rows = np.arange(len(owner))
            symbols[rows, best] = self._join(symbols[rows, best], symbols[rows, best + 1])
            keep = np.ones(symbols.shape, bool)
            keep[rows, best + 1] = False
            symbols = symbols[keep].reshape(len(owner), width - 1)
            keep = np.ones(agenda.shape, bool)
            keep[rows, best] = False
            agenda = agenda[keep].reshape(len(owner), width - 2)
            for has, pair in ((best > 0, best - 1), (best < width - 2, best)):
                r, c = rows[has], pair[has]
                agenda[r, c] = self.rank[self._join(symbols[r, c], symbols[r, c + 1])]
        return done

    def _with_bytes(self, symbols: list[int]) -> bytes:
        """Ids with characters that have no piece spelled out as bytes."""
        count, ids = len(self.bytes_of), []
        for s in symbols:
            ids += [s] if s < count else [self.byte_ids[b] for b in chr(s - count).encode()]
        return np.array(ids, "<u4").tobytes()

    def merge(self, part: str) -> bytes:
        """Ids of one part by the agenda of adjacent pairs."""
        symbols = list(part)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            right = after[left]
            if right < len(symbols):
                joined = symbols[left] + symbols[right]
                score = self.score.get(joined)
                if score is not None:
                    heapq.heappush(agenda, (-score, left, joined))

        for i in range(len(symbols) - 1):
            offer(i)
        while agenda:
            _, left, joined = heapq.heappop(agenda)
            right = after[left]
            if right >= len(symbols) or not symbols[left] or symbols[left] + symbols[right] != joined:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = joined, ""
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            offer(left)
            if before[left] >= 0:
                offer(before[left])
        return self._with_bytes([self._symbol(symbol) for symbol in filter(None, symbols)])

    def _learn(self, parts: set[str]) -> None:
        by_length: dict[int, list[str]] = {}
        for part in parts:
            by_length.setdefault(len(part), []).append(part)
        merged = {}
        for length, alike in by_length.items():
            merged |= self._merge_alike(alike) if length <= SHORT else {part: self.merge(part) for part in alike}
        if self.check:
            # The library puts a marker before its input, so it is left out here.
            marked = [part for part in parts if part[0] == MARK and len(part) > 1]
            wanted = np.fromiter(chain.from_iterable(self.library.encode([p[1:] for p in marked], num_threads=1)), "<u4").tobytes()
            if wanted != b"".join([merged[part] for part in marked]):
                raise ValueError("encoding differs from the sentencepiece library")
        self.known |= merged

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers, with begin and end ids; null counts as empty."""
        cut = []
        for text in texts:
            marked = (MARK + text).replace(" ", MARK) if text else ""
            if "\0" in marked or MARK * 2 in marked:
                cut.append(re.findall(f"{MARK}+[^{MARK}\n]*|\n|[^{MARK}\n]+", marked))
            else:
                cut.append(marked.replace(MARK, "\0" + MARK).replace("\n", "\0\n\0").split("\0"))
        parts = set().union(*cut)
        if len(self.known) + len(parts - self.known.keys()) > REMEMBERED:
            self.known = {"": b""}
        self._learn(parts - self.known.keys())
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.begin, self.end))
        known = self.known
        return [begin + b"".join([known[part] for part in parts]) + end for parts in cut]

    def decode(self, ids: bytes) -> str:
        """Text of ids given as little-endian 32-bit integers; the space added before the first piece goes."""
        text = b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


def encode_documents(df: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", digests_only: bool = False) -> DataFrame:
    """Encode every text and decode the ids again.

    Returns (doc_id, n_tokens, ids_sha256, decoded_sha256) and, unless
    ``digests_only``, ``ids`` (array) and ``decoded``.  ``model`` is a model file on the
    machine that starts the job; Spark hands a copy to every task.  Ids include the
    begin and end ids.  A null text counts as empty; texts of any length are encoded
    whole; repeated rows stay; an empty table gives an empty result.
    """
    spark = df.sparkSession
    name = os.path.basename(model)
    spark.sparkContext.addFile(model)
    kind = df.schema[id_col].dataType.simpleString()

    def run(batches):
        codec = PieceCodec(SparkFiles.get(name))
        for batch in (part for whole in batches for part in (whole.slice(i, ROWS) for i in range(0, whole.num_rows, ROWS))):
            ids = codec.encode(batch["text"].to_pylist())
            decoded = [codec.decode(i) for i in ids]
            columns = [
                batch["doc_id"], pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded]),
            ]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if not digests_only:
                columns += [pa.array([np.frombuffer(i, "<u4").astype("int32") for i in ids], pa.list_(pa.int32())), pa.array(decoded)]
                names += ["ids", "decoded"]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    rows = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, schema if digests_only else schema + ", ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the stored documents for the 32k BPE vocabulary in ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, tables_dir, "documents"), model, digests_only=True)
