"""Run one corpus operator from Parquet to Parquet: ``python -m skyledger.llm COMMAND``."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import (
    decontamination,
    embedding_dedup,
    language,
    packing,
    personal_data,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
    token_files,
)
from skyledger.session import build_session, materialize


def remove_repeats(docs: DataFrame, _: Namespace) -> DataFrame:
    """Remove the passages of 35 words or more that occur twice."""
    return substring_dedup.remove_repeats(docs)


def drop_near_duplicates(docs: DataFrame, _: Namespace) -> DataFrame:
    """Keep one document of each group with nearly the same SimHash."""
    return simhash.drop_near_duplicates(docs)


def group_embeddings(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Group vectors by their cosine and say which one of each group to keep."""
    return embedding_dedup.find_near_duplicates(embeddings, args.min_cosine)


def decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop the documents that repeat a benchmark, or cut the repeats out of them."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    return decontamination.decontaminate(docs, benchmark, args.cut_spans)


def redact(docs: DataFrame, _: Namespace) -> DataFrame:
    """Put placeholders for personal data."""
    return personal_data.redact(docs)


def scan_secrets(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add the spans of each document's secrets, or put placeholders for them."""
    return secret_scan.redact(docs) if args.redact else secret_scan.with_secrets(docs)


def identify_languages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's language, as learned from labelled texts."""
    model = language.train(docs.sparkSession.read.parquet(args.labelled))
    return language.with_language(docs, model)


def score_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's quality, as learned from trusted documents and the input itself."""
    tables = docs.sparkSession.read.parquet(args.trusted), docs
    described = [
        quality.with_features(table).select("doc_id", "features") for table in tables
    ]
    model = quality.train(*(materialize(table, "style") for table in described))
    return quality.with_quality_score(docs, model)


def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    pieces = packing.tokenize_and_chunk(docs, args.tokenizer, args.end_id, args.length)
    return packing.sequences(packing.pack(pieces, args.length))


def tokenise(docs: DataFrame, args: Namespace) -> None:
    """Write the documents' token ids as flat binary files."""
    token_files.write_tokens(docs, args.output, args.tokenizer, args.end_id)


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each sets ``job`` to a function of the input and arguments."""
    parser = ArgumentParser(
        prog="python -m skyledger.llm", description="Prepare training data."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job) -> ArgumentParser:
        own = commands.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        own.add_argument("input", help="a Parquet table")
        own.add_argument("output", help="a folder that does not exist yet")
        own.set_defaults(job=job)
        return own

    for job in (remove_repeats, drop_near_duplicates, redact):
        command(job)
    command(scan_secrets).add_argument(
        "--redact", action="store_true", help="rewrite the texts"
    )
    command(group_embeddings).add_argument("--min-cosine", type=float, default=0.95)
    command(identify_languages).add_argument(
        "--labelled", required=True, help="text and lang"
    )
    command(score_quality).add_argument(
        "--trusted", required=True, help="good documents"
    )
    cleaning = command(decontaminate)
    cleaning.add_argument("--benchmark", required=True, help="item_id and text")
    cleaning.add_argument(
        "--cut-spans", action="store_true", help="keep the rest of a document"
    )
    packer, writer = command(pack), command(tokenise)
    packer.add_argument(
        "--length", type=int, default=2048, help="tokens per sequence at most"
    )
    for own in (packer, writer):
        own.add_argument(
            "--tokenizer", required=True, help="a file that every executor can read"
        )
        own.add_argument(
            "--end-id", type=int, required=True, help="the id that ends a document"
        )
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command."""
    result = args.job(spark.read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)


if __name__ == "__main__":
    arguments = build_parser().parse_args()
    with build_session(f"skyledger.llm {arguments.job.__name__}") as session:
        run(session, arguments)
