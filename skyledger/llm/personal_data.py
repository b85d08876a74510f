"""Finding personal data by rules, and beyond them by bootstrapping, with built-in functions only.

Emails, IP addresses, card numbers and phone numbers that pass their checks are the seeds. The one
or two words before a mention are its cues, and cues and identifiers form a bipartite graph. Rounds
of joins score it as in Agichtein and Gravano, "Snowball" (2000): a cue is trusted if, over the
whole corpus, what follows it is mostly a trusted identifier, and an identifier is trusted if it
follows trusted cues. So "mobile" leads from ``+44 20 7946 0001`` to ``020 7946 0002``, which is
then found wherever it stands and teaches further cues.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import redaction, spans
from skyledger.llm.joins import lookup, row_key_columns, join_spans
from skyledger.llm.spans import Rule
from skyledger.session import materialize

DISCOVERED_KIND = "identifier"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(12, 19) & F.call_function(
        "luhn_check", _extract_digits(value)
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_candidate_identifier(value: Column) -> Column:
    return F.length(value).between(5, 64) & (
        value.contains("@") | (F.length(_extract_digits(value)) >= 4)
    )


# Possessive repeats and look-behinds change no match here. They keep a long run of letters or
# digits from taking quadratic time or overflowing the matcher's stack.
SEED_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Rule(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", _is_ip
    ),
    Rule("card", r"[0-9](?:[ -]?[0-9])++", accepts=_is_card),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", accepts=_is_phone),
)
SEED_KINDS = tuple(rule.kind for rule in SEED_RULES)

# What may be an identifier: groups of digits, or letters and digits joined by a few marks. The
# first line passes over plain words.
_CANDIDATE_RULE = Rule(
    DISCOVERED_KIND,
    r"(?<![\p{L}0-9])(?!\p{L}++(?![0-9._@/+-]))"
    r"(?:\(?[0-9]++(?:(?:[ ./-]|\) ?| ?\()[0-9]++(?![\p{L}@]))++"
    r"|@?[\p{L}0-9]++(?:[._@/+-][\p{L}0-9]++)*+)",
    "[0-9@]",
    _is_candidate_identifier,
)

_CUE_WORD = r"[\p{L}0-9]++"
_CUE_CHARS = 80
_BITMAP_SLOTS = 1 << 20

# An unscored identifier after a cue is far weaker evidence against it than an ordinary word.
_UNKNOWN_WEIGHT = 0.1


@dataclass(frozen=True)
class BootstrapConfig:
    """How far trust spreads.

    A cue counts once it precedes ``min_support`` distinct trusted identifiers and its precision
    reaches ``min_confidence``. Spreading ends when nothing new is found, or after ``max_rounds``.
    """

    min_support: int = 2
    min_confidence: float = 0.6
    max_rounds: int = 3


def with_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``spans``: each ``start``, exclusive ``end`` and ``kind`` in code points, in order.

    The kinds are ``SEED_KINDS``, which may overlap each other, and ``identifier`` for what was
    discovered, which overlaps nothing.

    A null or empty text has no spans, and long texts are searched whole. Every row gets the spans
    of its own text, whatever its id. Copies of a mention add to a cue's precision but not to its
    support. No documents give no rows.
    """
    mentions = materialize(
        docs.select(*row_key_columns(), F.inline(_extract_mentions(F.col("text")))),
        "mentions",
    )
    seeds = mentions.filter(F.col("kind") != DISCOVERED_KIND)
    trusted = _propagate_trust(
        _build_cue_graph(docs, mentions, bootstrap), seeds, bootstrap
    )
    candidates = mentions.filter(F.col("kind") == DISCOVERED_KIND)
    discovered = lookup(candidates, trusted.select("value"), ["value"], "left_semi")
    return join_spans(docs, seeds.unionByName(discovered))


def redact(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Every row, with each span of ``with_personal_data`` in ``text`` replaced by its kind.

    Rows without spans stay as they are. In the others ``length_column``, if the table has it, is
    set to the new number of characters.
    """
    return redaction.redact(
        docs, partial(with_personal_data, bootstrap=bootstrap), length_column
    )


def _extract_mentions(text: Column) -> Column:
    """The seeds and the candidates that overlap none, each with its ``value`` and its ``cues``."""

    def with_candidates(seeds: Column) -> Column:
        free = spans.drop_overlapping(F.concat(seeds, _CANDIDATE_RULE.find(text)))
        return F.concat(seeds, spans.filter_by_kind(free, DISCOVERED_KIND))

    def described(excerpt) -> Column:
        def describe(each: Column) -> Column:
            before = excerpt(
                F.greatest(each["start"] - _CUE_CHARS, F.lit(0)), each["start"]
            )
            cues = spans.let(
                _extract_cue_words(before),
                lambda words: _cue_hashes(words, F.size(words) - 1),
            )
            value = F.xxhash64(F.lower(excerpt(each["start"], each["end"])))
            return each.withField("value", value).withField(
                "cues", F.array_compact(cues)
            )

        return F.transform(
            spans.let(spans.find_spans(text, SEED_RULES), with_candidates), describe
        )

    return F.when(
        text.rlike(_CANDIDATE_RULE.hint), spans.with_excerpts(text, described)
    )


def _extract_cue_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_CUE_WORD), 0)


def _cue_hashes(words: Column, last: Column) -> Column:
    """The hashes of the word at ``last`` alone and with the one before, or null for too few."""
    word = F.get(words, last)
    previous = F.get(words, last - 1)
    return F.array(
        F.when(last >= 0, F.xxhash64(word)),
        F.when(last >= 1, F.xxhash64(previous, word)),
    )


def _build_cue_graph(
    docs: DataFrame, mentions: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """How often each ``value`` follows each ``cue``, as ``n``, with all the cue's ``n_uses``."""
    pairs = mentions.select("value", F.explode("cues").alias("cue"))
    edges = materialize(
        pairs.groupBy("cue", "value").agg(F.count("*").alias("n")), "cue-edges"
    )
    supported = (
        edges.groupBy("cue").count().filter(F.col("count") >= bootstrap.min_support)
    )
    return materialize(
        lookup(edges, _count_cue_occurrences(docs, supported), ["cue"], "inner"),
        "cue-graph",
    )


def _count_cue_occurrences(docs: DataFrame, cues: DataFrame) -> DataFrame:
    """How often each ``cue`` occurs anywhere in the corpus.

    A bitmap of the cues, whose size is bounded however many there are, discards most other words
    where they stand. The rest is counted before the shuffle and then matched exactly.
    """
    # Both generators run in generated code. An inner one would get a filter that splits again.
    split = docs.select(_extract_cue_words(F.col("text")).alias("words"))
    places = split.select("words", F.posexplode_outer("words").alias("last", "word"))
    uses = places.select(
        F.explode(_cue_hashes(F.col("words"), F.col("last"))).alias("cue")
    )

    slot = F.pmod(F.shiftright("cue", 6), F.lit(_BITMAP_SLOTS)).alias("slot")
    bit = F.expr("shiftleft(1L, int(cue & 63))")
    bitmap = F.broadcast(cues.groupBy(slot).agg(F.bit_or(bit).alias("bits")))
    likely = (
        uses.select("cue", slot)
        .join(bitmap, "slot")
        .filter(bit.bitwiseAND(bitmap.bits) != 0)
    )
    counted = likely.groupBy("cue").agg(F.count("*").alias("n_uses"))
    return counted.join(cues, "cue", "left_semi")


def _propagate_trust(
    graph: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Each trusted ``value`` with its ``trust``, which is 1 for a seed."""
    trusted = certain = materialize(
        seeds.selectExpr("value", "1d AS trust").distinct(), "trust"
    )
    n_trusted = trusted.count()
    for _ in range(bootstrap.max_rounds):
        vouched = lookup(
            graph, _confident_cues(graph, trusted, bootstrap), ["cue"], "inner"
        )
        doubt = F.product(1 - F.col("confidence"))
        scored = vouched.groupBy("value").agg((1 - doubt).alias("trust")).union(certain)
        trusted = materialize(
            scored.groupBy("value").agg(F.max("trust").alias("trust")), "trust"
        )
        n_before, n_trusted = n_trusted, trusted.count()
        if n_trusted == n_before:
            break
    return trusted


def _confident_cues(
    graph: DataFrame, trusted: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    evidence = (
        lookup(graph, trusted, ["value"])
        .groupBy("cue")
        .agg(
            F.count("trust").alias("support"),
            F.expr("sum(n * trust) AS known"),
            F.expr("sum(if(trust IS NULL, n, 0)) AS unknown"),
            F.expr("greatest(max(n_uses) - sum(n), 0) AS ordinary"),
        )
    )
    # The added 1 keeps a cue of few uses from looking certain.
    weight = F.col("known") + F.col("ordinary") + F.col("unknown") * _UNKNOWN_WEIGHT + 1
    scored = evidence.filter(F.col("support") >= bootstrap.min_support)
    scored = scored.select("cue", (F.col("known") / weight).alias("confidence"))
    return scored.filter(F.col("confidence") >= bootstrap.min_confidence)
