"""Personal data (PII) detection: strict rules provide seeds, and their context patterns bootstrap further matches.

Identifiers and the lexical patterns they appear in form a bipartite graph. Each iteration scores patterns by their
identifiers and identifiers by their patterns (Agichtein and Gravano, "Snowball"). For example, if "call me on"
mostly precedes well-formed phone numbers in a corpus, local numbers that follow those words are detected too.
Credentials are seeded in the same way, by the format of a key or the name that it is assigned to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.functions.columns import index_in_array
from gatecast.llm.tables import select_id_and_text
from gatecast.llm.words import make_text_udf
from gatecast.operators.joins import lookup_join
from gatecast.session import checkpoint

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

_MAILBOX_CHARACTERS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A run of letters, digits and separators that contains a digit or @, plus any trailing digit groups.
_IDENTIFIER = re.compile(
    r"(?:\([0-9]++\) ?)?(?<![\w@.+/-])(?=[\w.+/-]*?[0-9@])[\w@.+/-]++(?:(?<=[0-9]) [0-9][0-9./-]*+(?![\w@]))*+"
)
_MIN_IDENTIFIER_CHARS = 6
# The published formats of AWS access key ids, GitHub tokens, Google API keys and JSON web tokens.
_KEY_FORMAT = re.compile(
    r"AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|AIza[\w-]{35}|eyJ[\w-]++\.eyJ[\w-]++\.[\w-]++"
)
_SECRET_NAMES = r"token|secret|password|passwd|(?:api|access|secret)[ _-]?key"
_SECRET_ASSIGNMENT = re.compile(rf"""(?:{_SECRET_NAMES})["' ]*[:=]["' ]*\Z""")
# A context word includes the punctuation between it and the identifier, so quotes and colons do not prevent a match.
_WORD_BEFORE = re.compile(r"\w++\W*+")
_WORD_AFTER = re.compile(r"\W*+\w++")
_CONTEXT_CHARS = 60
# Smoothing prior: add this many misses to every pattern so that a few chance hits cannot make it trusted.
_PRIOR_MISSES = 2

_MENTIONS_SCHEMA = "array<struct<start long, end long, kind string, value string, patterns array<string>>>"
_MENTION_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "kind": pa.string(), "value": pa.string()}
    | {"patterns": pa.list_(pa.string())}
)


@dataclass(frozen=True)
class PersonalData:
    """The ``documents`` (``doc_id``, ``spans``) and the trusted ``patterns`` (``pattern``, ``kind``, ``confidence``).

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``confidence``, and a ``by_rule``
    flag that is true if a strict rule matched it. Spans are sorted by start, then by kind in ``KINDS`` order.
    """

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.6,
    max_turns: int = 5,
) -> PersonalData:
    """Return the personal data spans in each row of ``docs``, along with the learned context patterns.

    Matches from ``find_rule_spans`` are always reported. Keys in a known format and identifiers assigned to a name
    such as ``token`` are always reported as ``secret``. ``seeds`` may supply more known identifiers by ``kind`` and
    ``value``, including new kinds. A pattern's confidence is the fraction of its distinct identifiers that are of
    one kind, so duplicate texts have no effect. A pattern that reaches ``min_confidence`` propagates its kind and
    confidence to its other identifiers, wherever they occur. Iteration stops when nothing new is found;
    ``max_turns`` limits semantic drift from the seeds. Ties between kinds are broken alphabetically.

    Null and empty texts have no spans. Each row is evaluated on its own full text, even if ids are null or
    duplicated. Empty input gives empty output. The texts are read once, and only their identifiers are shuffled.
    """
    mentions = make_text_udf(_scan_mentions, _MENTIONS_SCHEMA)("text").alias("mentions")
    scanned = checkpoint(
        select_id_and_text(docs).select(
            "doc_id", mentions, F.monotonically_increasing_id().alias("row")
        )
    )
    exploded = scanned.select("row", F.inline("mentions"))
    known = exploded.select("value", "kind")
    if seeds is not None:
        known = known.union(seeds.select("value", "kind"))
    known = checkpoint(
        known.dropna()
        .groupBy("value")
        .agg(F.min("kind").alias("kind"), F.lit(1.0).alias("confidence"))
    )
    edges = checkpoint(
        exploded.select("value", F.explode("patterns").alias("pattern")).distinct()
    )
    scores, patterns = _bootstrap_patterns(edges, known, min_confidence, max_turns)

    learned_spans = lookup_join(
        exploded.filter(F.isnull("kind")).drop("kind"), scores, "value"
    )
    span = _build_sortable_span(
        F.col("start"), F.col("end"), F.col("kind"), F.col("confidence"), by_rule=False
    )
    learned_spans = learned_spans.groupBy("row").agg(
        F.collect_list(span).alias("learned")
    )
    rule_spans = F.filter("mentions", lambda m: m.kind.isNotNull())
    rule_spans = F.transform(
        rule_spans,
        lambda m: _build_sortable_span(
            m.start, m.end, m.kind, F.lit(1.0), by_rule=True
        ),
    )
    joined = scanned.select("doc_id", "row", rule_spans.alias("ruled")).join(
        learned_spans, "row", "left"
    )
    spans = F.sort_array(F.concat("ruled", F.coalesce("learned", F.array())))["span"]
    return PersonalData(joined.select("doc_id", spans.alias("spans")), patterns)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each character of ``text`` that falls within one of ``spans`` with an asterisk."""
    return F.aggregate(
        spans,
        text,
        lambda acc, span: F.overlay(
            acc, F.repeat(F.lit("*"), span.end - span.start), span.start + 1
        ),
    )


def find_rule_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield the start, end and kind of each well-formed identifier, in time linear in the text length.

    Within a kind, matches are leftmost and non-overlapping. A match that fails validation (IP: octets up to 255;
    card: 12 to 19 digits with a valid Luhn checksum; phone: 9 to 15 digits) is discarded entirely.
    """
    previous_end = 0
    for match in _MAIL_DOMAIN.finditer(text):
        min_start = max(previous_end, text.rfind("@", previous_end, match.start()) + 1)
        start = min_start + len(
            text[min_start : match.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < match.start():
            previous_end = match.end()
            yield start, match.end(), "email"
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield *match.span(), "ip"
    for match in _CARD.finditer(text):
        digits = _extract_digits(match[0])
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            yield *match.span(), "card"
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield *match.span(), "phone"


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _scan_mentions(texts: pa.Array) -> pa.Array:
    scan_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    mentions = [
        list(_find_mentions(text.as_py())) if needs_scan else []
        for text, needs_scan in zip(texts, scan_mask)
    ]
    return pa.array(mentions, pa.list_(_MENTION_TYPE))


def _find_mentions(text: str) -> Iterator[dict]:
    """Yield rule matches with their kind, and other candidate identifiers with a null kind."""
    spans = list(find_rule_spans(text))
    is_covered = bytearray(len(text))
    for start, end, _ in spans:
        is_covered[start:end] = b"\1" * (end - start)
    for match in _IDENTIFIER.finditer(text):
        start = match.start()
        end = match.start() + len(match[0].rstrip("./-"))
        if end - start < _MIN_IDENTIFIER_CHARS or all(is_covered[start:end]):
            continue
        # Some digits of a key may match as a card number, which must not leave the rest of the key exposed.
        if _is_secret(text, start, end):
            spans.append((start, end, SECRET))
        elif not any(is_covered[start:end]):
            spans.append((start, end, None))
    for start, end, kind in spans:
        patterns = _extract_context_patterns(text, start, end)
        yield {
            "start": start,
            "end": end,
            "kind": kind,
            "value": text[start:end],
            "patterns": patterns,
        }


def _is_secret(text: str, start: int, end: int) -> bool:
    return bool(
        _KEY_FORMAT.fullmatch(text, start, end)
        or _SECRET_ASSIGNMENT.search(_context_before(text, start))
    )


def _context_before(text: str, start: int) -> str:
    return text[max(start - _CONTEXT_CHARS, 0) : start].lower()


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Build patterns from the words around an identifier, replacing it with a placeholder for its general format."""
    value = text[start:end]
    placeholder = (
        "<address>"
        if "@" in value
        else "<code>" if any(map(str.isalpha, value)) else "<number>"
    )
    before = [
        "".join(word.split())
        for word in _WORD_BEFORE.findall(_context_before(text, start))
    ]
    after = [
        "".join(word.split())
        for word in _WORD_AFTER.findall(text[end : end + _CONTEXT_CHARS].lower())
    ]
    contexts = [
        (before[-1:], []),
        (before[-2:], []),
        (before[-1:], after[:1]),
        ([], after[:2]),
    ]
    lexical_contexts = [
        (left, right)
        for left, right in contexts
        if any(map(str.isalpha, "".join(left + right)))
    ]
    return sorted(
        {" ".join([*left, placeholder, *right]) for left, right in lexical_contexts}
    )


def _bootstrap_patterns(
    edges: DataFrame, known: DataFrame, min_confidence: float, max_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``kind`` and ``confidence`` of each known or discovered ``value`` and each trusted ``pattern``."""
    unknown_edges = checkpoint(
        lookup_join(edges, known.select("value"), "value", how="left_anti")
    )
    scores, inferred_count = known, 0
    for _ in range(max(max_turns, 1)):
        by_kind = lookup_join(edges, scores, "value", how="left").groupBy(
            "pattern", "kind"
        )
        # Decimal sums are order-independent, so the set of trusted patterns is deterministic.
        hits = F.sum(F.col("confidence").cast("decimal(7, 6)")).alias("hits")
        by_kind = by_kind.agg(F.count("*").alias("values"), hits)
        patterns = by_kind.groupBy("pattern").agg(
            _top_scoring_kind("hits"), (F.sum("values") + _PRIOR_MISSES).alias("trials")
        )
        confidence = (-F.col("best.negated").cast("double") / F.col("trials")).alias(
            "confidence"
        )
        trusted = patterns.select("pattern", "best.kind", confidence).filter(
            F.col("confidence") >= min_confidence
        )
        trusted = checkpoint(trusted)

        inferred = (
            lookup_join(unknown_edges, trusted, "pattern")
            .groupBy("value")
            .agg(_top_scoring_kind("confidence"))
        )
        inferred = checkpoint(
            inferred.select(
                "value", "best.kind", (-F.col("best.negated")).alias("confidence")
            )
        )
        scores = known.union(inferred)
        previous_count = inferred_count
        inferred_count = inferred.count()
        if inferred_count == previous_count:
            break
    return scores, trusted


def _top_scoring_kind(score_col: str) -> Column:
    """Return an aggregate expression for the ``negated`` maximum score and its ``kind``."""
    return F.min(
        F.when(
            F.col("kind").isNotNull(),
            F.struct((-F.col(score_col)).alias("negated"), "kind"),
        )
    ).alias("best")


def _build_sortable_span(
    start: Column, end: Column, kind: Column, confidence: Column, by_rule: bool
) -> Column:
    """Build a struct of two sort keys (start and kind order) followed by the ``span``."""
    fields = {
        "kind": kind,
        "start": start,
        "end": end,
        "confidence": confidence,
        "by_rule": F.lit(by_rule),
    }
    span = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.struct(
        start.alias("start"),
        index_in_array(KINDS, "string", kind).alias("turn"),
        span.alias("span"),
    )
