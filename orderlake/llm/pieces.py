"""SentencePiece encoding by sampling, and decoding.

A text can be cut into a vocabulary's pieces in many ways.  Training on several of
them makes a model robust.  :func:`sample_encodings` draws ``k`` different
segmentations of each text without replacement, the likelier ones more often.

The draw is a perturbed best-first search over the lattice of pieces.  The whole text
starts with a random Gumbel value.  Going down the lattice, the best choice at each
place keeps the value, and the other choices together get a lower one, according to
their probability.  The next segmentation branches off where the highest of these
values stands.  The value after the last one drawn tells how likely each segmentation
was to be included.

Numbers come from the row's key and the place in its text, so a row is encoded the
same way in each run and on any machine.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.texts import mix

BLANK, NEWLINE, END = 0x2581, 0x0A, 0x110000
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Hashes are found by the bits above these; a table of 2^16 places stays in a core's cache.
_SHIFT = 48
#: Characters of text that are searched at a time.
_CHARS = 1 << 20


@dataclass
class Vocabulary:
    """Pieces with their ids, and the ids of the 256 bytes for characters without a piece.

    A piece's probability falls with its rank in the vocabulary, by Zipf's law.
    """

    pieces: dict[str, int]
    byte_ids: np.ndarray
    tables: list = field(default_factory=list)
    spellings: list = field(default_factory=list)

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a SentencePiece model; by default the one in the folder TOKENIZER_DIR."""
        import sentencepiece

        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = {model.id_to_piece(i): i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        return cls(plain, np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]))

    def lookup(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: the first hash of each 16-bit prefix, the sorted hashes, ids and log-probabilities."""
        if not self.tables:
            ranks = {i: r for r, i in enumerate(sorted(self.pieces.values()))}
            total = np.log(np.sum(1 / np.arange(10, len(ranks) + 10)))
            for size in range(1, max(map(len, self.pieces), default=1) + 1):
                own = [(p, i) for p, i in self.pieces.items() if len(p) == size]
                hashes = rolled(np.array([[ord(c) for c in p] for p, _ in own], np.uint64).reshape(-1, size))
                ids = np.array([i for _, i in own], np.int32)
                order, near = np.argsort(hashes), np.full(1 << (64 - _SHIFT), -1, np.int32)
                near[(hashes[order] >> np.uint64(_SHIFT))[::-1]] = np.arange(len(order))[::-1]
                logp = -np.log(np.array([ranks[i] + 10 for i in ids], float)) - total
                self.tables.append((near, np.append(hashes[order], np.uint64(2**64 - 1)), ids[order], logp[order]))
        return self.tables

    def spell(self, ids: np.ndarray) -> str:
        """The text of the pieces, without the space before its first word.  Unknown ids are skipped."""
        if not self.spellings:
            known = {i: p.replace("\u2581", " ").encode("utf-8", "surrogatepass") for p, i in self.pieces.items()}
            known |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
            spelled = [known.get(i, b"") for i in range(max(known) + 2)]  # the last place is for ids beyond
            self.spellings += [pa.array(spelled, pa.large_binary()), np.array([len(x) for x in spelled])]
        spelled, sizes = self.spellings
        ids = np.where((ids >= 0) & (ids < len(sizes)), ids, len(sizes) - 1).astype(np.int64)
        size = int(sizes[ids].sum())
        # The spellings taken lie one after another in memory.
        return spelled.take(pa.array(ids)).buffers()[2][1:size].to_pybytes().decode("utf-8", "replace") if size > 1 else ""


def rolled(codes: np.ndarray) -> np.ndarray:
    value = np.zeros(len(codes), np.uint64)
    for k in range(codes.shape[1]):
        value = _roll(value, codes[:, k])
    return value


def _roll(value: np.ndarray, code: np.ndarray) -> np.ndarray:
    value = (value ^ (code + np.uint64(1))) * _STEP
    return value ^ (value >> np.uint64(32))


class Lattice:
    """The pieces that fit at each place of some distinct words, and their probabilities.

    ``first[place]`` is the first of a place's edges.  An edge has the ``size`` of its
    piece, its ``ids``, and the ``log`` of its probability over all ways to finish the
    word; ``upto`` is the probability of it and the edges before it at the same place.
    """

    def __init__(self, codes: np.ndarray, left: np.ndarray, vocabulary: Vocabulary):
        """``codes`` holds the words, each followed by END; ``left`` the characters left in its word."""
        n, self.left, letters = len(codes), left, codes.astype(np.uint64)
        # Places lie by the characters left, so that those with enough for a piece are the last ones.
        order = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")
        short = np.searchsorted(left[order], np.arange(len(vocabulary.lookup()) + 1) + 1)
        value, self.edges, found = np.zeros(n, np.uint64), np.zeros(n, np.int32), []
        for size, (near, hashes, ids, logp) in enumerate(vocabulary.lookup(), 1):
            places = order[short[size - 1]:]
            value = _roll(value[len(value) - len(places):], letters[places + (size - 1)])
            slot = near[value >> np.uint64(_SHIFT)]
            at = np.flatnonzero(slot >= 0)
            slot, wanted = slot[at], value[at]
            behind = np.flatnonzero(hashes[slot] < wanted)
            while len(behind):
                slot[behind] += 1
                behind = behind[hashes[slot[behind]] < wanted[behind]]
            hit = hashes[slot] == wanted
            at, slot = places[at[hit]], slot[hit]
            found.append((size, at, ids[slot], logp[slot]))
            self.edges[at] += 1
            if size == 1:  # a character without a piece is written as bytes
                alone = np.flatnonzero((self.edges == 0) & (left > 0))
                found.append((1, alone, np.full(len(alone), -1, np.int32), np.full(len(alone), -20.0)))
                self.edges[alone] = 1
        # Edges lie by place in the same order, so that word ends come first.
        counts = self.edges[order]
        self.first = np.zeros(n, np.int64)
        self.first[order] = np.cumsum(counts) - counts
        total = int(counts.sum())
        place, self.size, self.ids, score = np.empty(total, np.int64), np.empty(total, np.int64), np.empty(total, np.int32), np.empty(total)
        free = self.first.copy()
        for size, at, ids, logp in found:
            slot = free[at]
            place[slot], self.size[slot], self.ids[slot], score[slot] = at, size, ids, logp
            free[at] += 1
        starts = self.first[order[counts > 0]]
        self.log, self.upto = np.empty(total), np.empty(total)
        bounds = np.searchsorted(left[place[starts]], np.arange(1, left.max(initial=0) + 2))
        total, edges = np.zeros(n), np.append(starts, len(place))
        for low, high in zip(bounds[:-1], bounds[1:]):
            if low == high:
                continue
            own, begin = slice(edges[low], edges[high]), edges[low:high] - edges[low]
            counts = np.diff(edges[low:high + 1])
            ways = score[own] + total[place[own] + self.size[own]]
            top = np.maximum.reduceat(ways, begin)
            chance = np.exp(ways - np.repeat(top, counts))
            mass = np.add.reduceat(chance, begin)
            total[place[edges[low:high]]] = top + np.log(mass)
            chance /= np.repeat(mass, counts)
            sums = np.cumsum(chance)
            self.upto[own] = sums - np.repeat(sums[begin] - chance[begin], counts)
            self.upto[edges[low + 1:high + 1] - 1] = 2.0  # the last edge takes what is left
            self.log[own] = ways - np.repeat(total[place[edges[low:high]]], counts)


def _uniform(key: np.ndarray) -> np.ndarray:
    return ((mix(key) >> np.uint64(11)).astype(float) + 0.5) / 2**53


def _lower(top: np.ndarray, location: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """A Gumbel value at ``location``, given that it is below ``top``."""
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        value = location - np.log(np.exp(location - top) - np.log(draw))
    return np.where(np.isneginf(location), -np.inf, np.minimum(value, top))


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of the texts as ``codes`` and ``left``, and each text's words by start.

    A word starts at a blank after another character and beside a line feed: no piece
    reaches over these places.
    """
    joined = "".join(f" {t}" if t else "" for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    ends = np.cumsum([len(t) + 1 if t else 0 for t in texts])
    literal = codes == BLANK  # a blank symbol in the text itself has no piece
    codes = np.where(codes == 0x20, BLANK, np.where(literal, -BLANK, codes))
    before = np.append(-1, codes[:-1])
    new = ((codes == BLANK) & (before != BLANK)) | (codes == NEWLINE) | (before == NEWLINE)
    new[ends[(ends > 0) & (ends < len(codes))]] = True
    new[:1] = True
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(codes)))
    powers = np.cumprod(np.append(np.uint64(1), np.full(int(lengths.max(initial=1)), _STEP | np.uint64(1), np.uint64)))
    offset = np.arange(len(codes)) - np.repeat(starts, lengths)
    sums = np.add.reduceat(mix(codes.astype(np.uint64) + np.uint64(7)) * powers[offset], starts) if len(starts) else np.empty(0, np.uint64)
    _, first, which = np.unique(sums + lengths.astype(np.uint64), return_index=True, return_inverse=True)
    size = lengths[first] + 1
    begin = np.cumsum(size) - size
    inside = np.arange(size.sum()) - np.repeat(begin, size)
    left = np.repeat(size, size) - 1 - inside
    source = np.minimum(np.repeat(starts[first], size) + inside, max(0, len(codes) - 1))
    distinct = np.where(left == 0, END, codes[source]) if len(codes) else np.empty(0, np.int64)
    return distinct, left, begin[which], np.searchsorted(starts, np.append(0, ends))


@dataclass
class Draw:
    """One random way through each word: its edges in order, from ``first[w]`` for word ``w``."""

    place: np.ndarray
    edge: np.ndarray
    first: np.ndarray


def draw_words(words: np.ndarray, salts: np.ndarray, lattice: Lattice) -> Draw:
    place, which, step = words, np.arange(len(words)), 0
    places, edges, items = [], [], []
    while len(place):
        draw = _uniform(salts + np.uint64(step * int(_STEP) % 2**64))
        edge = lattice.first[place]
        on = np.flatnonzero(lattice.upto[edge] < draw)
        while len(on):
            edge[on] += 1
            on = on[lattice.upto[edge[on]] < draw[on]]
        places.append(place)
        edges.append(edge)
        items.append(which)
        place = place + lattice.size[edge]
        on = lattice.left[place] > 0
        place, which, salts, step = place[on], which[on], salts[on], step + 1
    # Pieces of a word go where the pieces of the words before end.
    counts = np.zeros(len(words) + 1, np.int64)
    for which in items:
        counts[which + 1] += 1
    first = np.cumsum(counts)
    place, edge = np.empty((2, first[-1]), np.int64)
    for step, which in enumerate(items):
        place[first[which] + step], edge[first[which] + step] = places[step], edges[step]
    return Draw(place, edge, first)


@dataclass
class Path:
    """A segmentation and, at each of its pieces, the highest value among the branches there.

    ``value`` ends where a branch would have less than e^-40 of the text's probability.
    """

    place: np.ndarray
    edge: np.ndarray
    value: np.ndarray
    origin: int
    taken: list[int]


def search(low: int, high: int, key: int, draws: list[Draw], lattice: Lattice) -> tuple[list[Path], float]:
    """Segmentations of the words ``low`` to ``high``, one for each draw, and the next one's value."""
    random = np.random.Generator(np.random.SFC64(key))
    top = -np.log(random.exponential())
    place, edge = (x[draws[0].first[low]:draws[0].first[high]] for x in (draws[0].place, draws[0].edge))
    paths = [Path(place, edge, _branches(lattice.log[edge], 0, top, None, random), -1, [])]
    while len(place):
        best = [int(p.value.argmax()) for p in paths]
        path, at = max(zip(paths, best), key=lambda x: x[0].value[x[1]])
        top = float(path.value[at])
        if len(paths) == len(draws) or np.isneginf(top):
            return paths, top
        path.value[at] = -np.inf
        taken = (path.taken if at == path.origin else []) + [int(path.edge[at])]
        word = low + int((lattice.left[path.place[:at] + lattice.size[path.edge[:at]]] == 0).sum()) + 1
        here, new, spare = int(path.place[at]), [], 0.0
        while lattice.left[here]:  # another piece here, then the rest of the word
            first = int(lattice.first[here])
            chance = np.exp(lattice.log[first:first + int(lattice.edges[here])])
            if not new:
                chance[np.array(taken) - first] = 0
            sums = chance.cumsum()
            picked = int(sums.searchsorted(random.random() * sums[-1], side="right"))
            spare = spare if new else float(sums[-1] - chance[picked])
            new.append((here, first + picked))
            here += int(lattice.size[first + picked])
        own, new = slice(draws[len(paths)].first[word], draws[len(paths)].first[high]), np.array(new)
        place = np.concatenate([path.place[:at], new[:, 0], draws[len(paths)].place[own]])
        edge = np.concatenate([path.edge[:at], new[:, 1], draws[len(paths)].edge[own]])
        paths.append(Path(place, edge, _branches(lattice.log[edge], at, top, spare, random), at, taken))
    return paths, -np.inf


def _branches(log: np.ndarray, start: int, top: float, spare: float | None, random: np.random.Generator) -> np.ndarray:
    """The best value, below ``top``, of the other choices at each piece from ``start`` on."""
    before = np.cumsum(log) - log
    enough = max(start + 1, int(np.searchsorted(-before, 40.0)))
    log, before = log[start:enough], before[start:enough]
    rest = -np.expm1(np.minimum(log, 0))
    if spare is not None:
        rest[:1] = spare
    with np.errstate(divide="ignore"):
        location = np.where(rest > 1e-12, before + np.log(rest), -np.inf)  # below, there is only rounding
    return np.concatenate([np.full(start, -np.inf), _lower(top, location, random.random(len(log)))])


def sample(texts: list[str], keys: np.ndarray, k: int, vocabulary: Vocabulary) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``k`` different (ids, log-probability, log of the inclusion probability)."""
    codes, left, words, bounds = _words(texts)
    lattice = Lattice(codes, left, vocabulary)
    keys = mix(keys.view(np.uint64))
    counts = np.diff(bounds)
    ordinal = (np.arange(len(words)) - np.repeat(bounds[:-1], counts)).astype(np.uint64)
    salts = mix(np.repeat(keys, counts) + ordinal * _STEP)
    draws = [draw_words(words, mix(salts + np.uint64(turn)), lattice) for turn in range(k)]
    out = []
    for n in range(len(texts)):
        paths, least = search(int(bounds[n]), int(bounds[n + 1]), int(keys[n]), draws, lattice)
        totals = [float(lattice.log[p.edge].sum()) for p in paths]
        out.append([(_ids(p, codes, lattice, vocabulary), total, _log_inclusion(total - least))
                    for p, total in zip(paths, totals)])
    return out


def _log_inclusion(above: float) -> float:
    """The log of the chance that a Gumbel value at this height above the threshold exceeds it."""
    return above if above < -30 else float(np.log(-np.expm1(-np.exp(min(above, 30.0)))))


def _ids(path: Path, codes: np.ndarray, lattice: Lattice, vocabulary: Vocabulary) -> np.ndarray:
    ids = lattice.ids[path.edge]
    unknown = np.flatnonzero(ids < 0)
    if not len(unknown):
        return ids
    spelled = np.abs(codes[path.place[unknown]])
    lengths = np.ones(len(ids), np.int64)
    lengths[unknown] = 1 + (spelled > 0x7F) + (spelled > 0x7FF) + (spelled > 0xFFFF)
    ids = np.repeat(ids, lengths)
    utf8 = spelled.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
    ids[ids < 0] = vocabulary.byte_ids[np.frombuffer(utf8, np.uint8)]
    return ids


def sample_encodings(documents: DataFrame, vocabulary: Vocabulary, k: int = 2, id: str = "doc_id",
                     text: str = "text", digest: bool = False) -> DataFrame:
    """``doc_id, sample, ids, log_prob, log_inclusion``: up to ``k`` segmentations of each text.

    Fewer come only where a text has fewer.  A null or empty text has one, without
    pieces.  Randomness depends on the id and the text: rows repeated as a whole get the
    same samples.  Other columns are not read.

    With ``digest``, each segmentation is decoded again and ``text_sha256`` tells the
    result.  It equals the digest of the document's text if nothing was lost.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.col(id).alias("doc_id"), value.alias("text"), F.xxhash64(F.col(id), value).alias("key"))
    schema = rows.select("doc_id", F.lit(0).alias("sample"), F.array(F.lit(0)).alias("ids"), F.lit(0.0).alias("log_prob"),
                         F.lit(0.0).alias("log_inclusion"), *[F.lit("").alias("text_sha256")] * digest).schema
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = batch.column("text").to_pylist(), batch.column("key").to_numpy()
            ends, low = np.cumsum([len(t) for t in texts]), 0
            while low < len(texts):
                high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + _CHARS, side="right")))
                found = sample(texts[low:high], keys[low:high], k, shared.value)
                row = [low + n for n, samples in enumerate(found) for _ in samples]
                flat = [s for samples in found for s in samples]
                offsets = np.cumsum([0, *(len(s[0]) for s in flat)]).astype(np.int32)
                ids = np.concatenate([s[0] for s in flat]).astype(np.int32)
                decoded = [hashlib.sha256(shared.value.spell(s[0]).encode()).hexdigest() for s in flat] if digest else []
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(row, pa.int64())),
                    pa.array([n for samples in found for n in range(len(samples))], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                    pa.array([s[1] for s in flat], pa.float64()), pa.array([s[2] for s in flat], pa.float64()),
                    *[pa.array(decoded, pa.string())] * digest], schema.names)
                low = high

    return rows.mapInArrow(encode, schema)


def decode_ids(rows: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add ``text``, which the pieces in ``ids`` spell; any segmentation gives back its text.

    Null ids give null.  Ids that the vocabulary lacks are skipped.
    """
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        return column.map(lambda x: None if x is None else shared.value.spell(x))

    return rows.withColumn(text, decode(F.col(ids)))
