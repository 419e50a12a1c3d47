"""Secret scans that link the parts of a credential.

Assigned secrets, access key ids and long hexadecimal strings are reported
wherever they stand. Weaker signs (a random-looking string, a login or client
id, a service address) are common in clean text. They are reported only where
parts that complement each other lie in one scope: a secret together with who
it is for or where it is used.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A keyword with a value, in any case of letters.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED = 6

#: Weak parts: who the credential is for, where it is used, and what may be the secret itself.
IDENTITY = re.compile(
    r"""\b(?:user(?:_?name)?|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+/_.-]{3,})""",
    re.IGNORECASE | re.ASCII,
)
#: A service address: a host by name or number, maybe with a user and a password before it.
ENDPOINT = re.compile(
    r"""\b[a-z][a-z0-9+]{1,15}://(?:(?P<user>[^\s/?\#:@"'<>]*+)(?::(?P<password>[^\s/?\#"<>]+))?@)?"""
    r"""(?P<host>[A-Za-z0-9_][A-Za-z0-9_.-]*|\[[0-9A-Fa-f:.]+\])(?::[0-9]+)?[A-Za-z0-9/_.-]*""",
    re.ASCII,
)
#: The paths of public addresses are full of harmless ids.
PUBLIC = re.compile(r"\.[A-Za-z]{2,}", re.ASCII)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}(?![A-Za-z0-9+/_=-])")
PIECE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
#: Mean length from which pieces are taken for words.
LONGEST_PIECES = 3

#: Kinds of spans; where two start together, they are listed in this order.
KINDS = ("assign", "access", "hex", "linked_secret", "linked_identity", "linked_endpoint")
BASE_KINDS = KINDS[:3]

Span = tuple[int, int, int]  # start, place in KINDS, end


def _base_spans(text: str) -> list[Span]:
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _looks_random(value: str) -> bool:
    """Upper and lower case, mixed with digits or changing too often for words and joined names.

    Pieces are words, with or without a capital, abbreviations and numbers. In
    random strings they have about two characters.
    """
    if value.lower() == value or value.upper() == value:
        return False
    pieces = PIECE.findall(value)
    return sum(c.isdigit() for c in value) >= 3 or sum(map(len, pieces)) < LONGEST_PIECES * len(pieces)


def _login_parts(address: re.Match[str]) -> Iterator[Span]:
    """The user and the password in a service address; a lone user that looks random is an access token."""
    if address["password"]:
        yield address.start("password"), 3, address.end("password")
    if address["user"]:
        token = not address["password"] and RANDOM.fullmatch(address["user"]) and _looks_random(address["user"])
        yield address.start("user"), 3 if token else 4, address.end("user")


def _near(
    spans: list[Span], starts: list[int], longest: int, begin: int, end: int, apart_from: Span | None = None
) -> bool:
    """Whether one of the spans, which are sorted by start, overlaps the interval but not the span apart_from."""
    for k in range(bisect_left(starts, begin - longest), len(spans)):
        if spans[k][0] >= end:
            return False
        if spans[k][2] > begin and not (apart_from and spans[k][0] < apart_from[2] and spans[k][2] > apart_from[0]):
            return True
    return False


def _linked(left: list[Span], right: list[Span], scope: int, apart: bool = False) -> set[Span]:
    """Interval join: the spans on the left with one on the right at most scope characters away.

    With ``apart``, one that overlaps the span on the left doesn't count.
    """
    right = sorted(right)
    starts = [s[0] for s in right]
    longest = max((s[2] - s[0] for s in right), default=0)
    return {s for s in left if _near(right, starts, longest, s[0] - scope, s[2] + scope, s if apart else None)}


def find_spans(text: str, scope: int = 200) -> list[Span]:
    """All spans of a text, by start and kind; weak ones only if parts that complement them are in scope."""
    base = _base_spans(text)
    addresses = list(ENDPOINT.finditer(text)) if "://" in text else []
    endpoints = [(m.start(), 5, m.end()) for m in addresses]
    logins = [part for m in addresses for part in _login_parts(m)]
    identities = [(m.start(), 4, m.end()) for m in IDENTITY.finditer(text)] if ":" in text or "=" in text else []
    identities += [s for s in logins if s[1] == 4]
    context = endpoints + identities + [s for s in base if s[1] == 1]
    if not context:
        return sorted(base)  # a weak secret needs one of them
    public = [(m.start(), 5, m.end()) for m in addresses if PUBLIC.search(m["host"])]
    covered = sorted(base + public + logins)
    starts, longest = [s[0] for s in covered], max(s[2] - s[0] for s in covered) if covered else 0
    weak = [
        (m.start(), 3, m.end())
        for m in RANDOM.finditer(text)
        if _looks_random(m[0]) and not _near(covered, starts, longest, m.start(), m.end())
    ]
    # The value of a client id may look random too, but doesn't complement itself.
    secrets = _linked(weak, context, scope, apart=True) | {s for s in logins if s[1] == 3}
    strong = [s for s in base if s[1] != 1]
    return sorted({*base, *secrets, *_linked(endpoints + identities, [*secrets, *strong], scope)})


def scan_secrets(docs: DataFrame, scope: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets in every whole text.

    Returns the id column and ``found``: an array of (kind, start, end) in code
    points, end exclusive, by start and then by kind. A null or empty text has
    none. Rows are handled one by one: repeated rows, null ids and other columns
    do no harm. ``scope`` is how many characters may lie between parts that are
    linked.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_spans(text.as_py(), scope)]
                for text in batch["text"]
            ]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.list_(span))], names=["id", "found"])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, found array<struct<kind: string, start: bigint, end: bigint>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def redact(text: str, scope: int = 200, mark: str = "[SECRET]") -> str:
    """The text with each secret replaced; spans that touch or overlap are replaced together."""
    parts, at, until = [], 0, -1
    for start, _, end in find_spans(text, scope):
        if start > until:
            parts += [text[at:start], mark]
        until = max(until, end)
        at = until
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, scope: int = 200, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """The same rows and columns with secrets in the text replaced by a mark.

    Null texts stay null. ``length_col`` names a column with the text's length in
    characters, which is set anew where the text changed.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch[text_col]]
            texts = [t and redact(t, scope) for t in texts]
            k = batch.schema.get_field_index(text_col)
            yield batch.set_column(k, batch.schema.field(k), pa.array(texts, batch.schema.field(k).type))

    cleaned = docs.mapInArrow(clean, docs.schema)
    if length_col:
        cleaned = cleaned.withColumn(length_col, F.char_length(text_col).cast(docs.schema[length_col].dataType))
    return cleaned
