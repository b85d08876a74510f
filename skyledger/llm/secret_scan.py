"""Finding secrets by rules, and by linking the parts of credentials, with built-in functions only.

A user name, a random-looking token or a host name alone is no finding. Next to a complementary
part it is one: the token after an access key id is its secret key. Such weak candidates are
interval-joined with the other parts of their scope, which is a paragraph or a ``[section]`` of a
document, and reported only if ``CONFIRMED_BY`` is met.
"""

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import redaction, spans
from skyledger.llm.joins import ROW_KEY, row_key_columns, join_spans
from skyledger.llm.spans import Rule
from skyledger.session import materialize

_ASSIGNMENT_PATTERN = r"""["']? *+[:=] *+["']?"""

STRONG_RULES = (
    Rule(
        "assign",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]++",
        "[:=]",
        lambda value: value.rlike(
            rf"^[A-Za-z_]++{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{6}}"
        ),
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}+"),
    Rule("hex", "[0-9a-f]{24,}+"),
)
STRONG_KINDS = tuple(rule.kind for rule in STRONG_RULES)

_CONTEXT_RULES = (
    Rule(
        "account",
        r"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|(?:client|account|app)_?id)"
        rf"{_ASSIGNMENT_PATTERN}[\w.@-]{{3,}}+",
        "[:=]",
    ),
    Rule(
        "endpoint",
        r"""(?i)(?<![a-z])(?:[a-z][a-z0-9+]{1,15}+://[^\s"'<>]++"""
        rf"|(?:host|server|endpoint){_ASSIGNMENT_PATTERN}[\w.:/-]{{3,}}+)",
        "[:=]",
    ),
)
_PASSPHRASE_RULE = Rule(
    "passphrase",
    rf"""(?i)(?<![a-z])(?:pass(?:phrase)?|pwd?|auth){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}+""",
    "[:=]",
)
_KEY_RULE = Rule(
    "key",
    "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}",
    "[0-9]",
    lambda value: value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]"),
)
_BOUNDARY_RULE = Rule("boundary", r"\n[ \t\r]*+(?:\n|\[[^\]\n]{1,80}+\])")

# For each weak kind, the sets of kinds that confirm it when all of one set are nearby.
CONFIRMED_BY = {
    "key": [{"access"}, {"account"}],
    "passphrase": [{"access"}, {"account"}, {"endpoint"}],
    "account": [{"assign"}, {"hex"}, {"key"}, {"passphrase"}],
    "endpoint": [
        {"access"},
        {"assign"},
        {"passphrase"},
        {"account", "hex"},
        {"account", "key"},
    ],
}


def with_secrets(docs: DataFrame, max_distance: int = 300) -> DataFrame:
    """Add ``spans``: each ``start``, exclusive ``end`` and ``kind`` in code points, in order.

    Matches of the ``STRONG_KINDS`` are always reported. Weak parts are reported if what confirms
    them lies in the same scope, with at most ``max_distance`` characters in between.

    A null or empty text has no spans, and long texts are searched whole. Every row gets the spans
    of its own text, even if its id is null or repeated. No documents give no rows.
    """
    parts = materialize(
        docs.select(*row_key_columns(), F.inline(_find_scoped_matches(F.col("text")))),
        "secret-parts",
    )
    weak = parts.filter(F.col("kind").isin(*CONFIRMED_BY))
    confirmed = (
        _with_nearby_kinds(weak, parts, max_distance)
        .filter(_is_confirmed())
        .drop("nearby")
    )
    return join_spans(
        docs, parts.filter(F.col("kind").isin(*STRONG_KINDS)).unionByName(confirmed)
    )


def redact(
    docs: DataFrame, max_distance: int = 300, length_column: str | None = None
) -> DataFrame:
    """Every row, with each span of ``with_secrets`` in ``text`` replaced by its kind.

    Rows without spans stay as they are. In the others ``length_column``, if the table has it, is
    set to the new number of characters.
    """
    return redaction.redact(
        docs, partial(with_secrets, max_distance=max_distance), length_column
    )


def _find_scoped_matches(text: Column) -> Column:
    """The strong and weak parts of a text, each with the number of its ``scope``."""

    def add_free(parts: Column, rule: Rule) -> Column:
        """A guess at a secret counts only where no other part explains the text."""
        return spans.let(
            parts,
            lambda known: F.concat(
                known,
                spans.filter_by_kind(
                    spans.drop_overlapping(F.concat(known, rule.find(text))), rule.kind
                ),
            ),
        )

    def scoped(marks: Column) -> Column:
        is_boundary = F.transform(
            marks, lambda each: (each["kind"] == _BOUNDARY_RULE.kind).cast("int")
        )
        scopes = spans.prefix_scan(is_boundary, operator.add)
        numbered = F.zip_with(
            marks, scopes, lambda each, scope: each.withField("scope", scope)
        )
        return F.filter(numbered, lambda each: each["kind"] != _BOUNDARY_RULE.kind)

    def scoped_if_any(parts: Column) -> Column:
        marks = F.sort_array(F.concat(parts, _BOUNDARY_RULE.find(text)))
        return F.when(F.size(parts) > 0, spans.let(marks, scoped))

    labelled = spans.find_spans(text, STRONG_RULES + _CONTEXT_RULES)
    return spans.let(
        reduce(add_free, (_PASSPHRASE_RULE, _KEY_RULE), labelled), scoped_if_any
    )


def _with_nearby_kinds(
    weak: DataFrame, parts: DataFrame, max_distance: int
) -> DataFrame:
    """The interval join: each weak part with the kinds of the parts within reach, ``nearby``.

    Scopes are cut into bins no wider than a reach, and the parts of one kind in a bin are reduced
    to their hull. A reach covers each bin that it touches up to one end, so it meets the hull
    exactly if it meets a part. However crowded a scope is, a part has a few partners per bin.
    """

    def bins(start: Column, end: Column) -> Column:
        width = max_distance + 1
        return F.explode(
            F.sequence(F.floor(start / width), F.floor(end / width))
        ).alias("bin")

    place = [*ROW_KEY, "scope", "bin"]
    binned = parts.select("*", bins(F.col("start"), F.col("end")))
    hulls = binned.groupBy(*place, F.col("kind").alias("partner")).agg(
        F.min("start").alias("hull_start"), F.max("end").alias("hull_end")
    )
    low = F.col("start") - max_distance
    high = F.col("end") + max_distance
    met = weak.select("*", bins(low, high)).join(hulls, place)
    within = met.filter((F.col("hull_start") <= high) & (F.col("hull_end") >= low))
    return within.groupBy(*weak.columns).agg(F.collect_set("partner").alias("nearby"))


def _is_confirmed() -> Column:
    cases = [
        reduce(
            operator.and_, (F.array_contains("nearby", each) for each in sorted(needed))
        )
        & (F.col("kind") == kind)
        for kind, alternatives in CONFIRMED_BY.items()
        for needed in alternatives
    ]
    return reduce(operator.or_, cases)
