"""Formatting conversations into training windows of a token budget.

A running sum of turn tokens decides where a window ends, always between turns. Later
windows repeat the system turn and a few turns of history; only assistant texts that are
new in a window count for the loss. A conversation streams through its task turn by turn,
so its length is not limited by memory.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from functools import cache
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BUDGET = 1024
HISTORY = 2              # turns that a later window repeats
WINDOW = "window int, text string, loss array<struct<start:int,end:int>>, repeated int, tokens int"

# Inside texts, one backslash more follows the bracket of everything that a chat template
# or tokenizer could take for control: <s>, </s>, <|...|>, [INST] and [/INST].
CONTROL = r"(?=/?s>|\||/?INST\])"
_ESCAPE = re.compile(r"([<\[]\\*)" + CONTROL)
_UNESCAPE = re.compile(r"([<\[]\\*)\\" + CONTROL)
_TURN = re.compile(r"<\|([^|]*)\|>(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def turns_of(text: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted window holds."""
    return [(unquote(role), unescape(body)) for role, body in _TURN.findall(text)]


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


class Conversation:
    """Cuts one conversation into windows while its turns arrive."""

    def __init__(self, budget: int, history: int):
        self.budget, self.number, self.system = budget, 0, None
        self.recent: deque = deque(maxlen=history)
        self.sum = self.begin = 0            # tokens of all turns so far, and before this window
        self.turns: list = []
        self.repeats: list = []

    def add(self, head: str, body: str, tokens: int, learn: bool, system: bool) -> Iterator[tuple]:
        if self.turns and sum(t[2] for t in self.repeats) + self.sum - self.begin + tokens > self.budget:
            yield self.window()
            free = self.budget - tokens
            self.repeats = []
            if self.system and self.system[2] <= free:
                self.repeats, free = [self.system], free - self.system[2]
            for turn in reversed(self.recent):
                if turn is self.system or turn[2] > free:
                    break
                self.repeats.insert(1 if self.system in self.repeats else 0, turn)
                free -= turn[2]
        turn = (head, body, tokens, learn)
        if system and not self.sum and self.system is None:
            self.system = turn
        self.sum += tokens
        self.turns.append(turn)
        self.recent.append(turn)

    def window(self) -> tuple:
        parts, loss, at = [], [], 0
        for k, (head, body, _, learn) in enumerate([*self.repeats, *self.turns]):
            if learn and k >= len(self.repeats):
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts.append(f"{head}{body}</s>")
            at += len(parts[-1])
        tokens = sum(t[2] for t in self.repeats) + self.sum - self.begin
        out = (self.number, "".join(parts), loss, len(self.repeats), tokens)
        self.number, self.begin, self.turns = self.number + 1, self.sum, []
        return out


def windows(turns: DataFrame, tokenizer: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Training windows of all conversations, one row each, in order within a partition.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Null roles and
    texts are empty, rows with one turn number go by role and text, and a null conv_id is a
    conversation too. ``loss`` holds the code-point spans of ``text`` to learn from: the
    assistant texts, each in the first window that has it. ``repeated`` counts the leading
    turns that an earlier window had. A turn longer than ``budget`` has a window of its own.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(x.split()[0] for x in ("window", "text", "loss", "repeated", "tokens"))]
    types = [None, pa.int32(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.int32(), pa.int32()]

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer).encode_batch_fast
        state, current = None, None

        def packed(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t or key_type) for c, t in zip(zip(*rows), types)], names)

        for whole in batches:
            key_type = whole.schema.field("conv_id").type
            for a in range(0, whole.num_rows, 500):
                part, out = whole.slice(a, 500).to_pydict(), []
                heads = [f"<|{quote(role or '', safe=' ')}|>" for role in part["role"]]
                bodies = [escape(text or "") for text in part["text"]]
                sizes = [len(x.ids) for x in encode([f"{h}{b}</s>" for h, b in zip(heads, bodies)], add_special_tokens=False)]
                for conv, role, head, body, size in zip(part["conv_id"], part["role"], heads, bodies, sizes):
                    if state is None or conv != current:
                        if state is not None:
                            out.append((current, *state.window()))
                        state, current = Conversation(budget, history), conv
                    out += [(conv, *w) for w in state.add(head, body, size, role == "assistant", role == "system")]
                if out:
                    yield packed(out)
        if state is not None:
            yield packed([(current, *state.window())])

    return turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text").drop("turn").mapInArrow(form, f"conv_id {kind}, {WINDOW}")


def read_back(formed: DataFrame) -> DataFrame:
    """Digests of what the windows of each conversation say, read from their formatted text."""
    kind = formed.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = state = None

        def digest() -> tuple:
            turns, said, learned, loss, size = state
            return current, turns, said.hexdigest(), learned, loss.hexdigest(), size

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if not row["window"]:
                    if state:
                        out.append(digest())
                    current, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in turns_of(row["text"])[row["repeated"]:]:
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    text = unescape(row["text"][span["start"]:span["end"]])
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(row["text"])
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in digest()], names)

    return formed.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")
