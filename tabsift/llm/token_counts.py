"""Token counts by a finite-state transducer compiled from a byte-level BPE.

BPE splits a piece of text so that any two neighbouring tokens would also come
out of their joined text alone. What the next byte does therefore depends only
on the tokens that can still grow, and each such set is a state. Transitions
say how much the token count changes. States are compiled when a text first
needs them.

Texts run through the transducer in chunks side by side. Each chunk is a map
from entry to exit state, constant if a piece begins in it. The maps are
composed by a parallel prefix scan, which tells every chunk's entry state.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.llm.packing import byte_letters
from tabsift.sources.tables import read_table

TOKEN_LIMIT = 1024
CHUNK = 128
BLOCK_CHARS = 1 << 20
MAX_STATES = 200_000
NEVER = float("inf")

OTHER, LETTER, NUMBER, SPACE, NONE = range(5)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _char_classes() -> np.ndarray:
    """Letter, number, white space or other, for each code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000
    )
    classes[WHITE_SPACE] = SPACE
    return classes


def piece_starts(points: np.ndarray, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where a piece begins that tokens don't cross, for each code point.

    Pieces are contractions, or runs of letters, numbers or other characters
    with the space before them, or white space. ``first`` marks the beginnings
    of texts.
    """
    kind = classes[points]
    before = np.concatenate(([NONE], kind[:-1]))
    before[first] = NONE
    after = np.concatenate((kind[1:], [NONE]))
    after[:-1][first[1:]] = NONE
    blank = kind == SPACE
    joined = np.concatenate(([False], points[:-1] == 32)) & (before == SPACE) & ~blank
    starts = (kind != before) & ~joined
    # The last of several white-space characters belongs to what follows.
    starts |= blank & (before == SPACE) & (after != SPACE) & (after != NONE)

    ends_text = np.append(first[1:], True)
    for at in np.flatnonzero((points == 39) & starts):
        tail = ""
        while len(tail) < 2 and not ends_text[at + len(tail)]:
            tail += chr(points[at + len(tail) + 1])
        found = next((c for c in CONTRACTIONS if tail.startswith(c)), None)
        if found:
            starts[at + 1 : at + 1 + len(found)] = False
            if not ends_text[at + len(found)]:
                behind = at + len(found) + 1
                # White space keeps its own rule; anything else begins anew.
                starts[behind] = True
    return starts


class Transducer:
    """States and transitions of one vocabulary, compiled on demand."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.special = [t["content"] for t in spec["added_tokens"]]
        byte_of = {letter: b for b, letter in byte_letters().items()}
        self.rank: dict[tuple[bytes, bytes], int] = {}
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        for k, (left, right) in enumerate(spec["model"]["merges"]):
            pair = bytes(byte_of[c] for c in left), bytes(byte_of[c] for c in right)
            self.rank[pair] = k
            self.parts.setdefault(pair[0] + pair[1], pair)
        self.tokens = set(self.parts) | {bytes([b]) for b in range(256)}
        # Each spelling is kept once, however many states hold it.
        self.tokens = {token: token for token in self.tokens}
        self.growing = {token[:k]: token[:k] for token in self.tokens for k in range(1, len(token))}
        self.edges: dict[tuple[bytes, bool], list] = {}
        self.classes = _char_classes()
        self.reset()

    def reset(self) -> None:
        """Forget all states but the first, where a piece begins."""
        self.column = np.full(256, -1)  # of each byte that texts had so far
        # A cell is the next state and the change of the count; 0 if not yet compiled.
        self.table = np.zeros((MAX_STATES + MAX_STATES // 4, 0), dtype=np.int32)
        start = ((b"", b"", 0),)
        self.states = [start]
        self.number = {start: 0}
        self.fits: dict[tuple[bytes, bytes], bool] = {}

    def _edge(self, token: bytes, right: bool) -> list[tuple[bytes, float]]:
        """The tokens at one edge while merges build ``token``, from its byte on,
        each with the rank of the merge that ends it."""
        chain = self.edges.get((token, right))
        if chain is None:
            chain, part = [(token, NEVER)], token
            while len(part) > 1:
                pair = self.parts[part]
                part = pair[right]
                chain.append((part, self.rank[pair]))
            chain.reverse()
            self.edges[token, right] = chain
        return chain

    def neighbours(self, left: bytes, right: bytes) -> bool:
        """Whether BPE leaves the two tokens apart when they stand side by side."""
        known = self.fits.get((left, right))
        if known is None:
            a, b = self._edge(left, True), self._edge(right, False)
            i = j = 0
            known = True
            while True:
                (x, x_ends), (y, y_ends) = a[i], b[j]
                merged = self.rank.get((x, y), NEVER)
                # Of equal merges, the one further left comes first.
                if merged < x_ends and merged <= y_ends and merged != NEVER:
                    known = False
                    break
                if x_ends == y_ends == NEVER:
                    break
                if x_ends <= y_ends:
                    i += 1
                else:
                    j += 1
            self.fits[left, right] = known
        return known

    def compile(self, state: int, byte: int) -> None:
        """Add the transition of a state on a byte.

        A state lists the beginnings of tokens that the text so far ends with,
        each with the token before it and the count up to there, less the
        count of the whole.
        """
        last, count, grown = b"", 0, []
        for begun, before, behind in self.states[state]:
            token = begun + bytes([byte])
            if token in self.tokens and (not before or self.neighbours(before, token)):
                last, count = self.tokens[token], behind + 1
            if token in self.growing:
                grown.append((self.growing[token], before, behind))
        following = tuple((t, b, k - count) for t, b, k in grown) + ((b"", last, 0),)
        if following not in self.number:
            if len(self.states) == len(self.table):
                self.table = np.concatenate((self.table, np.zeros_like(self.table)))
            self.number[following] = len(self.states)
            self.states.append(following)
        self.table[state, self.column[byte]] = self.number[following] << 8 | (count + 128)

    def step(self, states: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and changes of the count for pairs of state and byte."""
        cells = self.table[states, self.column[data]]
        if (cells == 0).any():
            new = np.flatnonzero(cells == 0)
            for state, byte in {*zip(states[new].tolist(), data[new].tolist())}:
                self.compile(state, byte)
            cells = self.table[states, self.column[data]]
        return cells >> 8, (cells & 255) - 128

    def _exits(self, data: np.ndarray, states: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Exit states of the chunks ``whole``, in which no piece begins; ``states`` has those of the others.

        Their maps are filled for the states in which they may be entered: the
        exit states of the chunk before, from any state filled in there. The
        token borders of different entry states soon coincide, so these are few.
        """
        follows = np.zeros(len(states) + 1, dtype=bool)
        follows[whole] = True
        first = whole[~follows[whole - 1]]
        roots = first << 32 | states[first - 1]
        # A cell of a map is its chunk and entry state in one number.
        cells, exits = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        new = np.union1d(roots, whole << 32)
        while len(new):
            chunk, state = new >> 32, new & 0xFFFFFFFF
            for k in range(CHUNK):
                state, _ = self.step(state, data[k, chunk])
            cells, exits = np.concatenate((cells, new)), np.concatenate((exits, state))
            onward = follows[chunk + 1]
            new = np.setdiff1d((chunk[onward] + 1) << 32 | state[onward], cells)
        order = np.argsort(cells)
        cells, exits = cells[order], exits[order]

        # Maps of 1, 2, 4 ... chunks: from each cell to the one that follows, or to the end.
        end = len(cells)
        chunk = cells >> 32
        jump = np.where(follows[chunk + 1], np.searchsorted(cells, (chunk + 1) << 32 | exits), end)
        jump = np.append(jump, end)
        reached = np.searchsorted(cells, roots)
        while (jump < end).any():
            reached = np.concatenate((reached, jump[reached]))
            reached = reached[reached < end]
            jump = jump[jump]
        return exits[np.sort(reached)]

    def run(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Change of the token count at each byte; ``starts`` marks piece beginnings."""
        if len(self.states) > MAX_STATES:
            self.reset()
        new = np.flatnonzero((np.bincount(data, minlength=256) > 0) & (self.column < 0))
        if len(new):
            self.column[new] = self.table.shape[1] + np.arange(len(new))
            wider = np.zeros((len(self.table), self.table.shape[1] + len(new)), dtype=np.int32)
            wider[: len(self.states), : self.table.shape[1]] = self.table[: len(self.states)]
            self.table = wider
        lanes = -(-len(data) // CHUNK)
        size = lanes * CHUNK
        data = np.pad(data, (0, size - len(data)), mode="edge").reshape(lanes, CHUNK).T.copy()
        starts = np.pad(starts, (0, size - len(starts)), constant_values=True).reshape(lanes, CHUNK).T.copy()
        changes = np.zeros((CHUNK, lanes), dtype=np.int16)
        # From each chunk's first boundary on, whatever state it is entered in.
        states = np.zeros(lanes, dtype=np.int32)
        known = np.zeros(lanes, dtype=bool)
        for k in range(CHUNK):
            known |= starts[k]
            states[starts[k]] = 0
            at = slice(None) if known.all() else np.flatnonzero(known)
            states[at], changes[k, at] = self.step(states[at], data[k, at])
        whole = np.flatnonzero(~known)
        if len(whole):
            states[whole] = self._exits(data, states, whole)
        at = np.flatnonzero(~starts[0])
        entered = states[at - 1]
        for k in range(CHUNK):
            inside = ~starts[k, at]
            at, entered = at[inside], entered[inside]
            if not len(at):
                break
            entered, changes[k, at] = self.step(entered, data[k, at])
        return changes.T.ravel()

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; special tokens in a text count as one."""
        parts, owner = [], []
        totals = np.zeros(len(texts), dtype=np.int64)
        for k, text in enumerate(texts):
            pieces = [text]
            for special in self.special:
                pieces = [p for piece in pieces for p in piece.split(special)]
            totals[k] = len(pieces) - 1
            parts += [p for p in pieces if p]
            owner += [k] * sum(map(bool, pieces))
        if not parts:
            return totals
        joined = "".join(parts)
        points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum([len(p) for p in parts])
        first = np.zeros(len(points), dtype=bool)
        first[np.concatenate(([0], ends[:-1]))] = True
        data = np.frombuffer(joined.encode(), dtype=np.uint8)
        heads = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each character
        starts = np.zeros(len(data), dtype=bool)
        starts[heads] = piece_starts(points, first, self.classes)
        changes = self.run(data, starts)
        # Each piece counts from 0: its sum of changes is its number of tokens.
        per_part = np.add.reduceat(changes[: len(data)].astype(np.int64), heads[first])
        np.add.at(totals, owner, per_part)
        return totals


_compiled: dict[str, Transducer] = {}


def token_counts(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit``.

    Returns the id, ``n_bytes``, ``n_tokens`` and ``over_limit``, one row for
    each input row. Null and empty texts have none of either. The vocabulary
    is read here and sent along, so workers need no such file.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if definition not in _compiled:
            _compiled[definition] = Transducer(definition)
        transducer = _compiled[definition]
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column("text")]
            n_bytes = [len(text.encode()) for text in texts]
            tokens = np.zeros(len(texts), dtype=np.int64)
            begin, size = 0, 0
            for k, text in enumerate(texts):
                size += len(text)
                if size >= BLOCK_CHARS or k == len(texts) - 1:
                    tokens[begin : k + 1] = transducer.count(texts[begin : k + 1])
                    begin, size = k + 1, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_bytes, pa.int64()), pa.array(tokens)],
                names=["id", "n_bytes", "n_tokens"],
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return (
        texts.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("id", id_col)
    )


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return token_counts(
        read_table(spark, tables_dir, "documents"), tokenizer_path or default_tokenizer()
    )
