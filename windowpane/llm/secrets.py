"""Find credentials in texts, and parts of credentials that only make sense together.

Some strings are credentials on their own: a value assigned to a name such as
``password``, an access key id, a long hexadecimal run.  Others, such as a user
name, an unnamed random string or an address, are harmless alone.  These weak
candidates are joined by position with the complementary parts of their
document and reported only when one of these lies within the same scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How many characters apart the parts of one credential may be.
SCOPE_CHARS = 200

# Kind: (pattern, group whose length counts, characters it needs), in the order of reports.
SECRETS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
CANDIDATES = {
    "user": (r"""(?i:\b(user|username|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+))""", 2, 3),
    "random": (r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,88}(?![A-Za-z0-9+/])", 0, 40),
    "endpoint": (r"""\b[a-z][a-z0-9+]{1,12}://[^\s"'<>|]+""", 0, 8),
}
# For each weak kind, the kinds that complement it.
COMPLEMENTS = {
    "user": ["assign", "hex", "random"],
    "random": ["access", "user"],
    "endpoint": ["assign", "access", "hex"],
}
KINDS = [*SECRETS, *CANDIDATES]
_SPANS = "array<struct<start: int, end: int>>"


def find_secrets(docs: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """Add the credentials found in each whole text to ``docs``.

    Adds ``secrets``, the spans that are credentials on their own, and
    ``linked``, the weak candidates confirmed by a complementary part at most
    ``scope_chars`` away.  Both are arrays of (start, kind, end) in code
    points, the end exclusive, ordered by start and then by kind as listed in
    KINDS.  Matches of a kind don't overlap; those of different kinds may.
    Both are empty for a null or empty text.  Existing columns of these two
    names are replaced; all other columns and rows stay as they are.

    Everything happens inside the row, so that no text is shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = SECRETS | CANDIDATES
    # One projection for each step: later steps use each match list several times.
    parts = docs.withColumns(
        {f"_{kind}_hits": _lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))) for kind, (pattern, *_) in patterns.items()}
        | {f"_{kind}_gaps": _lengths(F.split(text, pattern, -1)) for kind, (pattern, *_) in patterns.items()}
        | {f"_{kind}_sizes": _lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))
           for kind, (pattern, group, _) in patterns.items() if group})
    spans = parts.withColumns({f"_{kind}": _spans(kind, bool(group), least) for kind, (_, group, least) in patterns.items()})
    linked = [_labelled(kind, _near(F.col(f"_{kind}"), [F.col(f"_{other}") for other in COMPLEMENTS[kind]], scope_chars))
              for kind in CANDIDATES]
    return spans.withColumns({
        "secrets": F.array_sort(F.concat(*[_labelled(kind, F.col(f"_{kind}")) for kind in SECRETS])),
        "linked": F.array_sort(F.concat(*linked)),
    }).select(*[name for name in docs.columns if name not in ("secrets", "linked")], "secrets", "linked")


def _lengths(strings: Column) -> Column:
    return F.transform(strings, F.length)


def _spans(kind: str, sized: bool, least: int) -> Column:
    """Where the matches of a kind lie, from their lengths and those of the text between them."""
    hits = F.col(f"_{kind}_hits")
    matches = F.arrays_zip(F.slice(f"_{kind}_gaps", 1, F.size(hits)), hits,
                           F.col(f"_{kind}_sizes" if sized else f"_{kind}_hits")
                           ).cast("array<struct<gap: int, hit: int, size: int>>")
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(found: Column, match: Column) -> Column:
        start = found["at"] + match["gap"]
        end = start + match["hit"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(match["size"] >= least, F.concat(found["spans"], span))
                        .otherwise(found["spans"]).alias("spans"))

    return F.when(F.size(hits) == 0, F.array().cast(_SPANS)).otherwise(
        F.aggregate(matches, nothing, add, lambda found: found["spans"]))


def _near(candidates: Column, complements: list[Column], scope_chars: int) -> Column:
    """The candidates that a complementary span lies within the scope of."""
    parts = F.concat(*complements)
    return F.filter(candidates, lambda weak: F.exists(parts, lambda part: (
        part["start"] <= weak["end"] + scope_chars) & (part["end"] >= weak["start"] - scope_chars)
        & ((part["end"] <= weak["start"]) | (part["start"] >= weak["end"]))))


def _labelled(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda span: F.struct(
        span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), span["end"].alias("end")))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(kinds, span["kind"]), span["start"], span["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == KINDS.index(kind))).cast("long")


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mask``.

    Overlapping spans are replaced together.  Rows without a credential, and
    all other columns, stay as they are.
    """
    # The row travels as one column, so that its names can't meet those added here.
    found = find_secrets(docs.select("text", F.struct("*").alias("row")))
    text, spans = F.col("text"), F.array_sort(F.concat("secrets", "linked"))
    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(done: Column, span: Column) -> Column:
        before = F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mask))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when((span["start"] >= done["at"]), before).otherwise(done["text"]).alias("text"))

    def finish(done: Column) -> Column:
        return F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))

    masked = F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, nothing, cut, finish))
    return found.select(F.col("row").withField("text", masked).alias("row")).select("row.*")
