"""Chat records of many layouts turned into one training text with a loss mask.

A record is a JSON object. Its layout is known by a fingerprint, a hash of
its nested field paths, which selects a declarative mapping to canonical
turns. The training text looks like this::

    <|turn|>user
    What is new?
    <|end|>
    <|turn|>assistant
    Nothing.
    <|end|>

A control string inside a text gets a backslash in front, and one more where
backslashes already lead it, so every text can be read back unchanged.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm import tables

TURN, END = "<|turn|>", "<|end|>"
CONTROL = re.compile(r"(\\*)(<\|(?:turn|end)\|>)")
ESCAPED = re.compile(r"\\(\\*<\|(?:turn|end)\|>)")
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """How one family of records maps to turns.

    Either ``turns`` names a role for each text field, in order, or ``items``
    names a list whose entries have a role field and a text field. Fields in
    ``optional`` may be missing. ``roles`` renames roles.
    """

    name: str
    turns: tuple[tuple[str, str], ...] = ()
    items: str = ""
    role: str = ""
    text: str = ""
    optional: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def fingerprints(self) -> set[str]:
        """Fingerprints of all records of this layout, with and without its optional fields."""
        paths = {path for _, path in self.turns} if self.turns else {f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"}
        always = paths - set(self.optional)
        subsets = itertools.chain.from_iterable(itertools.combinations(self.optional, n) for n in range(len(self.optional) + 1))
        found = {_hash(always | set(extra)) for extra in subsets}
        return found if self.turns else found | {_hash({f"{self.items}[]"} | set(self.optional)), _hash({f"{self.items}[]"})}

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.turns:
            return [(role, _text(record[path])) for role, path in self.turns if path in record]
        turns = [(_text(item.get(self.role)), _text(item.get(self.text))) for item in record[self.items]]
        return [(self.roles.get(role, role), text) for role, text in turns]


LAYOUTS = (
    Layout("messages", items="messages", role="role", text="content"),
    Layout("conversations", items="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", turns=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout("completion", turns=(("user", "prompt"), ("assistant", "completion"))),
    Layout("instruction", turns=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("system", "input")),
)


def _text(value) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def _hash(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all fields without fields of their own; entries of a list share the path ``[]``."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value)) if value else {f"{path}[]"}
    return {path}


def fingerprint(record: dict) -> str:
    return _hash(field_paths(record))


def render(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The training text, and where in it (in characters) the texts to learn stand."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"{TURN}{_one_line(role)}\n"
        body = CONTROL.sub(r"\\\1\2", text)
        if role == LEARNED_ROLE:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts.append(f"{head}{body}\n{END}\n")
        at += len(parts[-1])
    return "".join(parts), spans


def _one_line(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a training text."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.index("\n", at)
        end = formatted.index(f"\n{END}\n", line + 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], formatted[at + len(TURN) : line])
        turns.append((role, unescape(formatted[line + 1 : end])))
        at = end + len(END) + 2
    return turns


def format_records(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``conv_id``, ``layout``, ``fingerprint``, ``formatted`` and ``loss`` for each row of ``conv_id`` and ``record``.

    ``loss`` lists the stretches of ``formatted``, in characters, that a model
    should learn: the assistant's texts. Null texts and roles count as empty.
    A record that is null, no JSON object or of an unknown layout keeps its
    row, with a null ``layout`` and ``formatted``, so that its fingerprint can
    be counted and a mapping added. Repeated rows are formatted one by one.
    """
    known = {mark: layout for layout in layouts for mark in layout.fingerprints()}

    def one(text: str | None) -> dict:
        try:
            record = json.loads(text or "")
        except ValueError:
            return {}
        if not isinstance(record, dict):
            return {}
        layout = known.get(mark := fingerprint(record))
        if layout is None:
            return {"fingerprint": mark}
        formatted, loss = render(layout.read(record))
        return {"layout": layout.name, "fingerprint": mark, "formatted": formatted, "loss": loss}

    kind = pa.struct([("layout", pa.string()), ("fingerprint", pa.string()), ("formatted", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def run(batches):
        for batch in batches:
            found = pa.array([one(text) for text in batch.column("record").to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *found.flatten()], names=["conv_id", *(f.name for f in kind)])

    return tables.map_arrow(
        records.select(F.col("conv_id").cast("long"), F.col("record").cast("string")),
        run,
        "conv_id long, layout string, fingerprint string, formatted string, loss array<struct<start: long, end: long>>",
    )


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Digests of training texts, computed from what is read back from them.

    Per row: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed,
    text, line feed for each turn), ``loss_chars`` and ``loss_sha256`` (all
    text under the loss mask), ``formatted_chars``. Rows without a training
    text give nulls.
    """
    names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    kind = pa.struct([(n, pa.string() if n.endswith("256") else pa.int64()) for n in names])

    def one(text: str | None, loss: list[dict]) -> dict:
        if text is None:
            return {}
        turns = read_back(text)
        learned = "".join(unescape(text[span["start"] : span["end"]]) for span in loss)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{role}\n{said}\n" for role, said in turns), learned)]
        return dict(zip(names, (len(turns), digests[0], len(learned), digests[1], len(text))))

    def run(batches):
        for batch in batches:
            rows = zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist())
            found = pa.array([one(text, loss) for text, loss in rows], kind)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *found.flatten()], names=["conv_id", *names])

    return tables.map_arrow(
        formatted.select("conv_id", "formatted", "loss"),
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
