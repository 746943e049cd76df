"""Run a corpus operator on a Parquet table, and write the result to a new Parquet table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from candlewick.llm import byte_bpe
from candlewick.llm.decontamination import find_contamination
from candlewick.llm.html_extraction import extract_main_text
from candlewick.llm.language_model import score_documents
from candlewick.llm.line_dedup import remove_repeated_lines
from candlewick.llm.quality import filter_by_quality
from candlewick.llm.secret_scan import find_secrets
from candlewick.llm.simhash import keep_one_per_group
from candlewick.llm.substring_dedup import remove_repeated_passages
from candlewick.llm.suffix_dedup import remove_repeated_bytes
from candlewick.session import get_session


def _decontaminate(documents: DataFrame, benchmark: str) -> DataFrame:
    return find_contamination(documents, documents.sparkSession.read.parquet(benchmark))


def _score(documents: DataFrame, held_out: str) -> DataFrame:
    return score_documents(documents, expr(held_out))


def _encode(documents: DataFrame, rank_file: str) -> DataFrame:
    return byte_bpe.encode(documents, byte_bpe.Tokenizer.from_rank_file(rank_file))


def _decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    return byte_bpe.decode(encoded, byte_bpe.Tokenizer.from_rank_file(rank_file))


# Maps each command to its operator, help text and extra argument names.
COMMANDS = {
    "extract": (extract_main_text, "take the main text of web pages"),
    "filter": (filter_by_quality, "drop documents of low quality"),
    "dedup-lines": (
        remove_repeated_lines,
        "remove lines within one edit of an earlier line",
    ),
    "dedup-documents": (keep_one_per_group, "keep one of each group of near copies"),
    "dedup-passages": (remove_repeated_passages, "remove later copies of 20 words"),
    "dedup-bytes": (remove_repeated_bytes, "remove all copies of 200 bytes"),
    "secrets": (find_secrets, "list the spans that look like credentials"),
    "decontaminate": (
        _decontaminate,
        "mark documents that hold benchmark text",
        "benchmark",
    ),
    "score": (
        _score,
        "score all texts, training where the SQL condition is false",
        "held_out",
    ),
    "encode": (_encode, "turn texts into token ids", "rank_file"),
    "decode": (_decode, "turn token ids back into bytes", "rank_file"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="candlewick.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (operator, help_text, *extra_args) in COMMANDS.items():
        command = subparsers.add_parser(name, help=help_text)
        command.set_defaults(operator=operator)
        for arg_name in ("source", "output", *extra_args):
            command.add_argument(arg_name)
    args = vars(parser.parse_args(argv))
    operator, source, output = map(args.pop, ("operator", "source", "output"))
    operator(get_session().read.parquet(source), **args).write.parquet(output)


if __name__ == "__main__":
    main()
