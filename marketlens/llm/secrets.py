"""Finding secrets such as passwords, access keys and private keys in texts, all rules in one pass."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.automaton import Automaton

SPANS = "array<struct<kind:string,begin:long,end:long>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` count if its ``value`` group, or all of it without one, is long enough."""

    kind: str
    pattern: str
    shortest: int = 1
    any_case: bool = False
    value: int = 0

    def long_enough(self, match: str) -> bool:
        if not self.value:
            return len(match) >= self.shortest
        found = re.fullmatch(self.pattern, match, re.IGNORECASE if self.any_case else 0)
        return len(found[self.value]) >= self.shortest


#: Assignments of secrets, cloud access keys and long hexadecimal keys.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, any_case=True, value=2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    # Shorter runs stand in every text, so the automaton itself counts to 16.
    Rule("hex", r"[0-9a-f]{16,}", 16),
)
#: Tokens of code hosting services and headers of private keys.
MORE_RULES = (
    Rule("hosting", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Rows (doc_id, spans) with the secrets of every text, by place and then by the order of ``rules``.

    Matches of a rule are leftmost, longest and do not overlap; too short ones
    are dropped and not tried again from inside.  ``begin`` and ``end`` count
    code points.  Null and empty texts have no spans, repeated rows are scanned
    each, and columns besides doc_id and text are ignored.
    """
    automaton = Automaton([(rule.pattern, rule.any_case) for rule in rules])

    def spans(text: str) -> list[dict]:
        raw = text.encode()
        found = [(begin, number, end) for number, begin, end in automaton.matches(raw) if rules[number].long_enough(raw[begin:end].decode())]
        if found and len(raw) > len(text):
            # Bytes that go on with a character do not count.
            before = np.concatenate([[0], np.cumsum((np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80)])
            found = [(int(before[begin]), number, int(before[end])) for begin, number, end in found]
        return [{"kind": rules[number].kind, "begin": begin, "end": end} for begin, number, end in sorted(found)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = pa.array((spans(text.as_py()) for text in batch.column("text")), kind)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], names=["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(scan, f"doc_id long, spans {SPANS}")
