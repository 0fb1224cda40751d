"""Find credentials in texts with one automaton for all rules.

The automaton marks, in a single pass over the bytes, each position where a
rule can match; the rule is then applied at just those positions to read the
extent of the match and to check its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortpulse.llm.arrow import text_bytes, text_slices
from cohortpulse.llm.automaton import StartFinder, compile_starts


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of one of the pattern's groups."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("chat_app", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("map_service", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]+", 30),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def find_secrets(documents: DataFrame, text: str = "text", carry: Sequence[str] = ("doc_id",),
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """Columns ``carry`` and ``secrets``: spans (kind, start, end) in order of start, then of the rules.

    Matches of one rule are leftmost and do not overlap; matches whose group is
    shorter than the rule's least length are left out afterwards.  Positions
    count characters, the end excluded.  A null or empty text has no spans;
    every input row gives one row, repeated rows included.
    """
    finder = compile_starts([rule.pattern for rule in rules])
    regexes = [re.compile(rule.pattern.encode()) for rule in rules]
    schema = T.StructType([*(documents.schema[name] for name in carry), T.StructField("secrets", SPANS)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, -1):
            spans = _spans(batch.column(-1), finder, rules, regexes)
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, kind)], [*carry, "secrets"])

    return documents.select(*carry, documents[text].alias("_text")).mapInArrow(scan, schema)


def _spans(texts: pa.Array, finder: StartFinder, rules: Sequence[Rule],
           regexes: Sequence[re.Pattern]) -> list[list[dict]]:
    data, offsets = text_bytes(texts)
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    places, bits = finder.starts(data, offsets)
    owners = np.searchsorted(offsets, places, side="right") - 1
    for row in np.unique(owners):
        own = slice(*np.searchsorted(owners, [row, row + 1]))
        content = data[offsets[row]:offsets[row + 1]]
        characters = np.concatenate([[0], np.cumsum((content & 0xC0) != 0x80)])
        content = content.tobytes()
        kept = []
        for number, (rule, regex) in enumerate(zip(rules, regexes)):
            end = 0
            for start in places[own][(bits[own] >> number & 1) == 1] - offsets[row]:
                if start >= end:
                    match = regex.match(content, start)
                    end = match.end()
                    if len(match[rule.group]) >= rule.least:
                        kept.append((int(characters[start]), number, int(characters[end])))
        found[row] = [{"kind": rules[number].kind, "start": start, "end": end} for start, number, end in sorted(kept)]
    return found
