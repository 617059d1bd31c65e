"""Detect and redact credentials using a trigram index.

Each rule's regex runs only on documents whose postings satisfy its trigram query. A rule with no
required trigrams, such as a run of hexadecimal digits, runs on all documents. No shuffle is needed.

Edge cases: null and empty texts have no matches, and null stays null. Spans with the same start
follow rule order. Every input row produces one output row, including duplicates and rows without
an id. Long texts are not truncated. An empty table produces an empty result, and other columns are
passed through regardless of their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    col,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyloom.llm import trigrams

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_FINDINGS_TYPE = pa.struct({"spans": _SPANS_TYPE, "redacted": pa.string()})


@dataclass(frozen=True)
class Rule:
    """A rule that detects one ``kind`` of secret as leftmost, non-overlapping ``pattern`` matches.

    Matches whose capture ``group`` is shorter than ``min_length`` are then discarded.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match.span()


# Assignments to sensitive variable names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w+/=\s]*(-----END [A-Z ]+-----)?",
    ),
    Rule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bbearer +[\w.~+/-]{24,}=*"),
    Rule("url_login", r"://[^\s/:@]+:[^\s/:@]{3,}@"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
)


def scan_index(
    index: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "<redacted>"
) -> DataFrame:
    """Return each indexed ``document`` as a struct, with its ``spans`` and ``redacted`` text.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Overlapping and
    adjacent spans are merged for redaction, and each merged range is replaced with ``mask``.
    """
    queries = [trigrams.build_trigram_query(rule.pattern) for rule in rules]
    candidate_cols = {
        f"rule{i}": trigrams.candidates(query)
        for i, query in enumerate(queries)
        if query != trigrams.MATCH_ALL
    }
    exploded_df = index.withColumns(candidate_cols).select(
        posexplode("documents").alias("place", "document"), *candidate_cols
    )
    is_candidate = [
        array_contains(name, col("place")) if name in candidate_cols else lit(True)
        for name in (f"rule{i}" for i in range(len(rules)))
    ]

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def apply_rules(texts: pa.Array, rule_flags: pa.Array) -> pa.Array:
        findings = (
            _match_and_redact(
                text.as_py() or "",
                [rule for rule, flag in zip(rules, flags) if flag],
                mask,
            )
            for text, flags in zip(texts, rule_flags.to_pylist())
        )
        return pa.array(findings, _FINDINGS_TYPE, size=len(texts))

    findings_df = exploded_df.select(
        "document", apply_rules("document.text", array(*is_candidate)).alias("found")
    )
    return findings_df.selectExpr(
        "document", "found.spans", "nvl(found.redacted, document.text) AS redacted"
    )


def scan(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Index the documents and scan them in one pass. See :func:`scan_index` for the result."""
    return scan_index(trigrams.build_index(documents), rules)


def redact(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return all documents with secrets masked, updating ``n_chars`` (if any) on redacted rows."""
    masked = col("document").withField("text", col("redacted"))
    if "n_chars" in documents.columns:
        length = F.length("redacted").cast(documents.schema["n_chars"].dataType)
        masked = masked.withField("n_chars", length)
    document = when(size("spans") > 0, masked).otherwise(col("document"))
    return (
        scan(documents, rules).select(document.alias("document")).select("document.*")
    )


def _match_and_redact(
    text: str, rules: Sequence[Rule], mask: str
) -> tuple[list[tuple], str | None]:
    spans = [(rule.kind, *span) for rule in rules for span in rule.find(text)]
    spans.sort(key=lambda span: span[1])
    unmasked_parts, max_end = [], 0
    for _, start, end in spans:
        if start > max_end or not unmasked_parts:
            unmasked_parts.append(text[max_end:start])
        max_end = max(max_end, end)
    return spans, mask.join([*unmasked_parts, text[max_end:]]) if spans else None
